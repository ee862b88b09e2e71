"""A plain-Python model of the scoring run, used only to check the Spark jobs.

It reads the same Parquet tables with pyarrow and applies the rules record
by record with the standard library (json, re, strptime, Decimal), so it
shares no code with the engine. It is meant for small tables.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FIELDS = ("event_id", "company_name", "category", "severity", "confidence", "published_at", "country", "source", "description")

CATEGORIES = {
    "cybersecurity": "cybersecurity", "cyber security": "cybersecurity", "cyber": "cybersecurity",
    "legal regulatory": "legal_regulatory", "legal": "legal_regulatory", "regulatory": "legal_regulatory",
    "financial": "financial", "financial distress": "financial", "finance": "financial",
    "supply chain": "supply_chain",
    "leadership": "leadership", "leadership change": "leadership", "management": "leadership",
    "fraud reputation": "fraud_reputation", "fraud": "fraud_reputation", "reputation": "fraud_reputation",
}
COUNTRIES = {
    "usa": "United States", "us": "United States", "unitedstates": "United States",
    "uk": "United Kingdom", "unitedkingdom": "United Kingdom",
    "uae": "United Arab Emirates", "unitedarabemirates": "United Arab Emirates",
    "aus": "Australia", "australia": "Australia",
    "india": "India", "japan": "Japan", "germany": "Germany", "singapore": "Singapore",
}
NULL_TOKENS = {"null", "none", "n/a"}
SUFFIX = re.compile(r"\b(pvt\.?\s*ltd|ltd|limited|inc|llc|llp|corp|co)\.?\s*$")
DATE_FORMS = [
    (r"\d{4}-\d{1,2}-\d{1,2}[Tt]\d{1,2}:\d{1,2}:\d{1,2}[Zz]", "%Y-%m-%dT%H:%M:%SZ"),
    (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}", "%Y/%m/%d %H:%M"),
    (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"),
    (r"[A-Za-z]+ \d{1,2}, \d{4}", "%B %d, %Y"),
    (r"\d{1,2} [A-Za-z]{3} \d{4}", "%d %b %Y"),
]


def squish(s):
    return None if s is None else " ".join(s.split())


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def title(s):
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def clean_company(s):
    if s is None:
        return None
    t = squish(s).strip(" ,")
    return t or None


def company_key(clean):
    low = clean.lower()
    folded = re.sub(r"[^a-z0-9]+", " ", SUFFIX.sub("", low, count=1)).strip()
    return folded or low


def category(s):
    if s is None:
        return None
    return CATEGORIES.get(squish(s.lower().replace("-", " ").replace("_", " ")))


def optional(s):
    if s is None:
        return None
    t = squish(s)
    return None if t == "" or t.lower() in NULL_TOKENS else t


def country(s):
    t = optional(s)
    if t is None:
        return None
    return COUNTRIES.get(t.lower().replace(".", "").replace(" ", ""), title(t))


def severity(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if 1 <= v <= 5 else None


def confidence(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v + 0.0 if 0.0 <= v <= 1.0 else None


def published(s):
    if s is None:
        return None
    t = squish(s)
    for guard, fmt in DATE_FORMS:
        if re.fullmatch(guard, t):
            try:
                return datetime.strptime(t, fmt).replace(tzinfo=timezone.utc)
            except ValueError:
                return None
    return None


def folded_description(d):
    return re.sub(r"[^a-z0-9 ]", "", squish((d or "").lower()))


def _rows(path):
    return pq.read_table(path).to_pylist()


def feed_records(pages):
    by_pull = defaultdict(lambda: defaultdict(list))
    for a in pages:
        by_pull[a["pull_id"]][a["page"]].append(a)
    out = []
    for pull in sorted(by_pull):
        for page in sorted(by_pull[pull]):
            good = None
            for a in sorted(by_pull[pull][page], key=lambda a: (a["attempt"], a["fetch_id"])):
                if a["http_status"] != 200 or a["body"] is None:
                    continue
                try:
                    body = json.loads(a["body"])
                except ValueError:
                    continue
                if isinstance(body, dict) and isinstance(body.get("results"), list):
                    good = (a, body)
                    break
            if good is None:
                break
            a, body = good
            for pos, r in enumerate(body["results"]):
                rec = {f: as_text(r.get(f)) for f in FIELDS}
                out.append(dict(pull_id=pull, page=page, pos=pos, fetched_at=a["fetched_at"], **rec))
            if body.get("has_more") is not True:
                break
    return out


def raw_union(tables_dir):
    api = feed_records(_rows(f"{tables_dir}/feed_pages.parquet"))
    csv = {}
    for r in _rows(f"{tables_dir}/csv_rows.parquet"):
        csv.setdefault((r["file_name"], r["row_no"]), r)
    raw = []
    for r in api:
        raw.append(dict(origin="api", batch=str(r["pull_id"]), page=r["page"], pos=r["pos"], arrived_at=r["fetched_at"],
                        **{f: r[f] for f in FIELDS}))
    for key in sorted(csv, key=lambda k: (k[0].encode("utf-8"), k[1])):
        r = csv[key]
        raw.append(dict(origin="csv", batch=r["file_name"], page=0, pos=r["row_no"], arrived_at=r["landed_at"],
                        **{f: r[f] for f in FIELDS}))
    for i, r in enumerate(raw):
        r["ingest_order"] = i + 1
    return raw


def check(r):
    c = dict(r)
    c["c_company"] = clean_company(r["company_name"])
    c["c_category"] = category(r["category"])
    c["c_severity"] = severity(r["severity"])
    c["c_confidence"] = confidence(r["confidence"])
    c["c_published"] = published(r["published_at"])
    for name, check_value, text in [
        ("company_name", c["c_company"], "missing or blank company_name"),
        ("category", c["c_category"], "unrecognized category: "),
        ("severity", c["c_severity"], "invalid severity (must be integer 1-5): "),
        ("confidence", c["c_confidence"], "invalid confidence (must be float 0-1): "),
        ("published_at", c["c_published"], "unparseable published_at: "),
    ]:
        if check_value is None:
            c["reject_code"] = name
            c["reason"] = text if name == "company_name" else text + (r[name] if r[name] is not None else "null")
            return c
    c["reject_code"] = None
    return c


def run(tables_dir, as_of):
    raw = raw_union(tables_dir)
    checked = [check(r) for r in raw]
    rejected = [c for c in checked if c["reject_code"]]
    valid = []
    for c in checked:
        if c["reject_code"]:
            continue
        key = company_key(c["c_company"])
        desc = optional(c["description"])
        valid.append(dict(
            origin=c["origin"], batch=c["batch"], page=c["page"], pos=c["pos"], ingest_order=c["ingest_order"],
            arrived_at=c["arrived_at"], event_id=optional(c["event_id"]), company_name=c["c_company"], company_key=key,
            category=c["c_category"], severity=c["c_severity"], confidence=c["c_confidence"],
            published_at=c["c_published"], country=country(c["country"]), source=optional(c["source"]),
            description=desc, incident_key="|".join([key, c["c_category"], folded_description(desc)]),
        ))
    return dict(raw=raw, rejected=rejected, validated=valid, **resolve(valid, as_of))


def resolve(valid, as_of):
    """Names, survivors, scores and profiles of validated records."""
    names = defaultdict(Counter)
    first = {}
    for v in valid:
        names[v["company_key"]][v["company_name"]] += 1
        first.setdefault((v["company_key"], v["company_name"]), v["ingest_order"])
    canonical = {
        k: min(cnt, key=lambda n: (-cnt[n], first[(k, n)])) for k, cnt in names.items()
    }
    groups = defaultdict(list)
    for v in valid:
        groups[v["incident_key"]].append(v)
    survivors, duplicates = [], []
    for key, rows in groups.items():
        best = min(rows, key=lambda v: (3 - sum(v[f] is not None for f in ("event_id", "country", "source")), v["ingest_order"]))
        s = dict(best, company_name=canonical[best["company_key"]], group_size=len(rows))
        survivors.append(s)
        for v in rows:
            if v is not best:
                duplicates.append(dict(v, company_name=canonical[v["company_key"]], group_size=len(rows),
                                       survivor_order=best["ingest_order"]))
    scored = []
    for s in survivors:
        age = (as_of.date() - s["published_at"].astimezone(timezone.utc).date()).days
        weight = 1.0 if age <= 7 else 0.8 if age <= 30 else 0.6
        exact = Decimal(s["severity"] * 20) * Decimal(repr(s["confidence"])) * Decimal(str(weight))
        score = float(min(Decimal(100), exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        scored.append(dict(s, days_old=age, recency_weight=weight, event_risk_score=score))
    by_company = defaultdict(list)
    for e in scored:
        by_company[e["company_name"]].append(e)
    profiles = []
    for name, events in by_company.items():
        top = sorted(events, key=lambda e: (-e["event_risk_score"], e["ingest_order"]))[:5]
        cents = sum(round(e["event_risk_score"] * 100) for e in top)
        n = len(top)
        risk = ((2 * cents + n) // (2 * n)) / 100
        level = "HIGH" if risk >= 70 else "MEDIUM" if risk >= 40 else "LOW"
        cats = Counter(e["category"] for e in events)
        countries = Counter(e["country"] for e in events if e["country"] is not None)
        profiles.append(dict(
            company_name=name, risk_score=risk, risk_level=level, event_count=len(events),
            top_categories=sorted(cats, key=lambda c: (-cats[c], c))[:3],
            country=min(countries, key=lambda c: (-countries[c], c.encode("utf-8"))) if countries else None,
        ))
    return dict(canonical=canonical, survivors=survivors, duplicates=duplicates, scored=scored, profiles=profiles)
