"""The reports here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from tabml.operators.records import address_history, label_rows
from tests.helpers import as_bag


def test_history_equals_counting_earlier_reports(spark):
    draw = random.Random(2)
    header = "Dates,Category,Address,Id"
    rows = []
    for i in range(400):
        day, hour = draw.randrange(1, 32), draw.randrange(3)
        rows.append(f"2014-04-{day:02d} 0{hour}:00:00,{draw.choice('ABC')},{draw.choice(['', 'Main St', 'Main St', 'main st'])},7")
    rows += rows[:20]
    lines = [("a", 1, header), ("b", 1, header)] + [("ab"[i % 2], 2 + i, r) for i, r in enumerate(rows)] + [("b", 9999, "cut,off")]
    table = spark.createDataFrame(lines, "file string, line_no long, line string").repartition(3)

    def time(row: str) -> tuple[int, str]:
        day = int(row[8:10])  # 31 April is 1 May
        return day, row[11:13]

    expected = []
    for file, number, row in lines[2:-1]:
        _, label, address, _ = row.split(",")
        known = Counter(r.split(",")[1] for r in set(rows) if r.split(",")[2] == address and time(r) < time(row))
        top = min(known, key=lambda x: (-known[x], x)) if known else None
        expected.append((file, number, label, sum(known.values()), top, known[top] / sum(known.values()) if known else None))
    found = address_history(table)
    assert as_bag(found.collect()) == as_bag(expected)
    assert found.count() == label_rows(table).count()
