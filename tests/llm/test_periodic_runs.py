"""Periodic runs against their plain definition; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from changecast.llm import periodic_runs


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for place, equal in enumerate(same):
            if equal:
                continue
            length = place - start + period
            part = words[start:start + length]
            smaller = any(part[shift:] == part[:-shift] for shift in range(1, period))
            if place > start and length >= max(12, 2 * period) and not smaller:
                found.append((start, length, period))
            start = place + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_their_definition():
    draw = random.Random(5)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(70))]
        if words and draw.random() < 0.7:
            start, period = draw.randrange(len(words)), draw.randint(1, 12)
            words[start:] = [words[start + i % min(period, len(words) - start)] for i in range(len(words) - start)]
            words += words[draw.randrange(len(words)):]
        assert periodic_runs.find_runs(np.array(words, dtype=np.int64)) == runs_by_definition(words)


def test_long_texts_take_one_run_each():
    assert periodic_runs.find_runs(np.arange(100_000) % 7) == [(0, 100_000, 7)]
    assert periodic_runs.find_runs(np.arange(100_000)) == []


def test_report_on_odd_rows(spark):
    texts = {1: "a b " * 8 + "end", 2: None, 3: "", 4: " \n\t", 5: "x " * 12, 6: "x " * 11, 7: "é\u00a0é ü\n" * 9}
    rows = [(i, text, "clash", None) for i, text in texts.items()]
    schema = "doc_id long, text string, runs string, start string"
    found = periodic_runs.run_report(spark.createDataFrame([*rows, rows[0], (None, "y " * 20, None, None)], schema)).collect()
    report = {row.doc_id: tuple(row)[1:] for row in found}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    nothing = (0, None, None, None, None, digest(""))
    assert len(found) == 9 and report[2] == report[3] == report[4] == (*nothing, digest(""))
    assert report[1] == (1, 0, 16, 2, 8000, digest("0,16,2\n"), digest("a b end"))
    assert report[5] == (1, 0, 12, 1, 12000, digest("0,12,1\n"), digest("x"))
    assert report[6] == (*nothing, digest(" ".join("x" * 11)))
    assert report[7] == (1, 0, 18, 2, 9000, digest("0,18,2\n"), digest("é\u00a0é ü"))
    assert report[None][:4] == (1, 0, 20, 1)
    assert periodic_runs.run_report(spark.createDataFrame([], schema)).count() == 0
