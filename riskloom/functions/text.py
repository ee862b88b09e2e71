"""Column expressions that clean and standardise raw event text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from itertools import chain
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.settings import (
    CATEGORY_ALIASES,
    COUNTRY_ALIASES,
    LEGAL_SUFFIX_PATTERN,
    NULL_TOKENS,
)

# Unicode white space, plus the file/group/record/unit separators that
# Python's str.split also treats as white space. Visible ASCII is ruled out
# first, because it is most of any text and cheap to test.
_WHITESPACE = r"[[^!-~]&&[\s\x1c-\x1f]]"

# Runs of white space other than a single space, which can stay as it is.
_UNEVEN_WHITESPACE = rf"(?U){_WHITESPACE}(?:(?<! )|(?={_WHITESPACE})){_WHITESPACE}*"


def _runs_without(kept: str) -> str:
    """Pattern of runs of any characters but the given ones, which must be ASCII.

    Java looks characters up to \\xff in a table if they are listed one by one,
    which is faster than testing ranges or a negated class.
    """
    return "[" + "".join(f"\\x{i:02x}" for i in range(256) if chr(i) not in kept) + r"\x{100}-\x{10FFFF}]+"


_NOT_LETTER_OR_DIGIT = _runs_without(ascii_lowercase + digits)
_NOT_FOLDED = _runs_without(ascii_lowercase + digits + " ")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(table: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in table.items()))


def squish(c) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), _UNEVEN_WHITESPACE, " "))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space only."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def clean_company_name(c) -> Column:
    """Display name: squished, outer spaces and commas removed, '' -> null."""
    stripped = F.regexp_replace(squish(c), r"^[ ,]+|[ ,]+$", "")
    return F.when(stripped != "", stripped)


def folded_company_name(clean_name) -> Column:
    """Lower case, at most one trailing legal suffix removed, runs of
    anything outside a-z0-9 folded to one space, trimmed."""
    no_suffix = F.regexp_replace(F.lower(_col(clean_name)), LEGAL_SUFFIX_PATTERN, "")
    return F.trim(F.regexp_replace(no_suffix, _NOT_LETTER_OR_DIGIT, " "))


def company_match_key(clean_name) -> Column:
    """Key that groups spellings of one company.

    The folded name (see ``folded_company_name``); a name that folds to
    nothing keeps its lower-cased text as key, so such names never merge
    with each other.
    """
    folded = folded_company_name(clean_name)
    return F.when(folded != "", folded).otherwise(F.lower(_col(clean_name)))


def category_lookup_key(c) -> Column:
    return squish(F.translate(F.lower(_col(c)), "-_", "  "))


def category_from_key(lookup_key, aliases: dict | None = None) -> Column:
    """Canonical category of an already computed lookup key, else null."""
    return F.try_element_at(_map_literal(aliases or CATEGORY_ALIASES), _col(lookup_key))


def standardize_category(c, aliases: dict | None = None) -> Column:
    """One of the canonical categories, or null for unknown spellings."""
    return category_from_key(category_lookup_key(c), aliases)


def title_case(c) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter;
    lower-case all other letters."""
    s = _col(c)
    parts = F.split(s, r"(?<=\P{L})(?=\p{L})")
    titled = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    # words of plain letters, which most texts are, need no splitting
    return F.when(s.rlike(r"\A[A-Za-z]+(?: [A-Za-z]+)*\z"), F.initcap(s)).otherwise(F.array_join(titled, ""))


def _is_null_token(s: Column) -> Column:
    # the start of a long text shows that it is no token
    start = F.substring(s, 1, max(map(len, NULL_TOKENS)) + 1)
    return (s == "") | F.lower(start).isin(*NULL_TOKENS)


def country_lookup_key(c) -> Column:
    """Country text as the alias list spells it: squished, lower case, no dots or spaces."""
    return F.translate(F.lower(squish(c)), ". ", "")


def country_from_squished(s, aliases: dict | None = None) -> Column:
    """Country of already squished text: null tokens to null, aliases to a
    name, else title case."""
    s = _col(s)
    key = F.translate(F.lower(s), ". ", "")
    named = F.coalesce(F.try_element_at(_map_literal(aliases or COUNTRY_ALIASES), key), title_case(s))
    return F.when(~_is_null_token(s), named)


def standardize_country(c, aliases: dict | None = None) -> Column:
    """Null tokens to null, known aliases to one name, else title case."""
    return country_from_squished(squish(c), aliases)


def null_unless_text(s) -> Column:
    """Already squished text, or null when blank or a null token."""
    s = _col(s)
    return F.when(~_is_null_token(s), s)


def clean_optional_text(c) -> Column:
    """Squished text, or null when blank or a null token; case is kept."""
    return null_unless_text(squish(c))


def folded_description(clean_description) -> Column:
    """Description as it enters the incident key: lower case, squished,
    everything but a-z, 0-9 and space deleted; null counts as ''."""
    return folded_squished_description(squish(_col(clean_description)))


def folded_squished_description(squished) -> Column:
    """``folded_description`` of text that is squished already."""
    return F.regexp_replace(F.lower(F.coalesce(_col(squished), F.lit(""))), _NOT_FOLDED, "")


def incident_key(company_key, category, clean_description) -> Column:
    """Duplicate-report key: company key | category | folded description."""
    return F.concat_ws("|", _col(company_key), _col(category), folded_description(clean_description))
