"""Runs of repeated words against a search over every period and start."""

import random

from quarry.llm.word_runs import MIN_PERIODS, MIN_WORDS, collapsed_runs, run_digests


def all_runs(words):
    found, n = [], len(words)
    for period in range(1, n // MIN_PERIODS + 1):
        start = 0
        while start < n - period:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            smaller = any(all(words[start + i] == words[start + i + q] for i in range(length - q)) for q in range(1, period))
            if length >= max(MIN_WORDS, MIN_PERIODS * period) and not smaller:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", " a  b\ta b\na b a b ", "x\xa0y " * 7, "é " * 9, "a b " * 40 + "b a " * 40]
    for _ in range(400):
        parts = [[rng.choice("abc") for _ in range(rng.randint(1, 6))] * rng.randint(1, 9) for _ in range(rng.randint(1, 5))]
        texts.append(" ".join(w for p in parts for w in p))
    unit = [f"w{i}" for i in range(300)]
    return [*texts, " ".join(unit * 5 + unit[:17]), "one two three " * 3000]


def test_runs_equal_a_search_over_all_periods(spark):
    texts = dict(enumerate(made_up_texts()))
    frame = spark.createDataFrame([(i, t, "other", "columns") for i, t in texts.items()], "doc_id bigint, text string, runs string, collapsed string").coalesce(1)
    rows = {r.doc_id: r for r in collapsed_runs(frame).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [tuple(r) for r in rows[i].runs]
        if len(words) < 1000:
            assert runs == all_runs(words), text
        assert rows[i].collapsed == collapse(words, runs)
    last = len(texts) - 1
    assert [tuple(r) for r in rows[last].runs] == [(0, 9000, 3)] and rows[last].collapsed == "one two three"
    assert [tuple(r) for r in rows[last - 1].runs] == [(0, 1517, 300)]


def test_digests_name_the_first_longest_run(spark):
    frame = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, None), (2, None), (3, "a b a b a b a b a")], "doc_id bigint, text string")
    rows = run_digests(collapsed_runs(frame)).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 2, 0, 6, 1, 6000), (2, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 1, 0, 9, 2, 4500)]
    assert run_digests(collapsed_runs(frame.limit(0))).count() == 0
