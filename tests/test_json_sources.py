"""Pages and exports with odd JSON; all bodies are made up."""

from __future__ import annotations

from datetime import datetime

from riskloom.schemas import FEED_PAGES_TABLE
from riskloom.sources.exports import broken_exports, feed_export_records
from riskloom.sources.feed import feed_page_records

NOW = datetime(2026, 7, 1)


def test_pages_keep_numbers_and_survive_odd_elements(spark):
    bodies = [
        '{"results": [{"event_id": "a \\"-1.50\\" b", "severity": 4, "confidence": 4.50}, 7, null, {"confidence": 1e-05, "severity": -0}]}',
        '{"results": []} {"x": 1}',
        '{"results": {"event_id": "E"}}',
        '[{"results": []}]',
        '{"results": [{"event_id": "cut',
        '{"results": [{"event_id": "E9", "description": "two\\nlines 3.10"}]}\n',
    ]
    rows = [(i, i, 1, 50, 1, NOW, 200, None, body) for i, body in enumerate(bodies)]
    found = feed_page_records(spark.createDataFrame(rows, FEED_PAGES_TABLE)).collect()
    assert sorted((r.pull_id, r.pos, r.event_id, r.severity, r.confidence, r.description) for r in found) == [
        (0, 0, 'a "-1.50" b', "4", "4.50", None),
        (0, 1, None, None, None, None),
        (0, 2, None, None, None, None),
        (0, 3, None, "-0", "1e-05", None),
        (5, 0, "E9", None, None, "two\nlines 3.10"),
    ]


def test_exports_must_be_one_array_of_objects(spark):
    contents = ['[{"severity": 4.0}]', "[null]", "[7]", '[{"severity": 1}] []', "[]", "", '[{"severity": 1}', "{}"]
    schema = "export_id long, exported_at timestamp, file_name string, content string"
    exports = spark.createDataFrame([(i, NOW, str(i), c) for i, c in enumerate(contents)], schema)
    assert [(r.export_id, r.severity) for r in feed_export_records(exports).collect()] == [(0, "4.0")]
    assert sorted(r.export_id for r in broken_exports(exports).collect()) == [1, 2, 3, 5, 6, 7]
