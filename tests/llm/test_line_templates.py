import random

import pytest

from eventlens.llm.line_templates import drop_recurring_lines


def test_boilerplate_goes_and_the_rest_stays(spark):
    rnd = random.Random(3)
    line = lambda: " ".join("".join(rnd.choice("aeinorst") for _ in range(rnd.randrange(2, 9))) for _ in range(12))
    # Invented notices: one with variable fields, one the same everywhere.
    rows = []
    for i in range(30):
        own = [line() for _ in range(4)]
        notice = f"Printed on day {rnd.randrange(1000)} by press number {i} in the old town"
        rows.append((i, "\n".join([own[0], "All rights reserved.", own[1], "", notice, *own[2:]]), "x"))
    copy = "\n".join(line() for _ in range(5))
    rows += [(100 + i, copy, "x") for i in range(8)] + [(200, None, None), (201, "", "x"), (None, "All rights reserved.", "x"), (5, rows[5][1], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string").repartition(4)
    got = drop_recurring_lines(df)
    assert got.columns == df.columns
    want = []
    for i, text, x in rows:
        if i is not None and 0 < i < 30:
            text = "\n".join(t for t in text.split("\n") if not t.startswith(("All rights", "Printed on")))
        want.append((i, text, x))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert drop_recurring_lines(df.limit(0)).count() == 0


def invented_line(rnd):
    return " ".join("".join(rnd.choice("aeinorst") for _ in range(rnd.randrange(2, 9))) for _ in range(12))


@pytest.mark.parametrize("size", [2, 3])
def test_blocks_go_wherever_they_stand(spark, size):
    # Invented blocks of lines in otherwise different invented texts.
    rnd = random.Random(size)
    blocks = {at: [invented_line(rnd) for _ in range(size)] for at in (0, 3, 6)}
    rows, want = [], {}
    for i in range(60):
        own, at = [invented_line(rnd) for _ in range(6)], i % 3 * 3
        rows.append((i, "\n".join(own[:at] + blocks[at] + own[at:])))
        want[i] = rows[-1][1] if i < 3 else "\n".join(own)
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert dict(map(tuple, got.collect())) == want


def test_copies_do_not_protect_boilerplate(spark):
    # An invented notice in 20 different texts and in many copies of one more, most with a changed word.
    rnd = random.Random(4)
    notice, texts = "All rights reserved.", [[invented_line(rnd) for _ in range(8)] for _ in range(21)]
    rows = [(i, own[:4], own[4:]) for i, own in enumerate(texts[:20])]
    for i in range(100, 400):
        copy = [line.split() for line in texts[20]]
        copy[rnd.randrange(8)][rnd.randrange(12)] = f"changed{'abc'[i % 3]}"
        own = [" ".join(words) for words in copy] if i % 4 else texts[20]
        rows.append((i, own[:4], own[4:]))
    df = spark.createDataFrame([(i, "\n".join([*a, notice, *b])) for i, a, b in rows], "doc_id long, text string")
    got = dict(map(tuple, drop_recurring_lines(df.repartition(4)).collect()))
    assert got == {i: "\n".join([*a, *([] if i else [notice]), *b]) for i, a, b in rows}


def test_different_short_lines_with_the_same_first_words_stay(spark):
    # Invented lines.
    ends = ["see my mother", "buy fresh bread", "find a doctor", "hear the band", "post two letters", "swim", "sleep early", "read old books"]
    rows = [(i, f"I went to {end}\nThe end") for i, end in enumerate(ends)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: text if i == 0 else text.split("\n")[0] for i, text in rows}
