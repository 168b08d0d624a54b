"""Line validation against a direct Python statement of the acceptance rules.

Lines are assembled at random from valid and broken field pieces; all of them are made up for
the test.
"""

import datetime
import random
import re


from loomstat.plans.actions import tag_action_lines

DIGITS = re.compile(r"[0-9]+")
LIST = re.compile(r"null|[0-9]+(,[0-9]+)*")


def _real(text, fmt, shape):
    if not re.fullmatch(shape, text):
        return False
    try:
        datetime.datetime.strptime(text, fmt)
        return True
    except ValueError:
        return False


def expected_reason(line):
    text = line[:-1] if line.endswith("\r") else line
    f = text.split("_")
    if len(f) != 13:
        return "field_count"
    ok = (_real(f[0], "%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
          and _real(f[4], "%Y-%m-%d %H:%M:%S", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
          and DIGITS.fullmatch(f[1]) and f[2] != "" and DIGITS.fullmatch(f[3])
          and re.fullmatch(r"-1|[0-9]+", f[6]) and re.fullmatch(r"-1|[0-9]+", f[7])
          and all(LIST.fullmatch(x) for x in f[8:12]) and DIGITS.fullmatch(f[12]))
    return None if ok else "bad_value"


PIECES = {
    0: ["2026-07-01", "2024-02-29", "2023-02-29", "2026-13-01", "2026-7-01", "2026-04-31", " 2026-07-01", ""],
    1: ["7", "100137", "", "12a", "٣"],
    2: ["bbb60fac-3b8b", "s1", "", " ", "é"],
    3: ["1", "50", "", "x", "-1"],
    4: ["2026-07-01 00:06:57", "2026-07-01 25:61:00", "2026-07-01 23:59:60", "2024-02-29 12:00:00",
        "2023-02-29 12:00:00", "2026-07-01 7:06:57", "2026-07-01T00:06:57"],
    5: ["null", "lamp", "", "Desk Lamp ", "灯"],
    6: ["-1", "12", "", "-2", "1.5"],
    7: ["-1", "77", "", "x"],
    8: ["null", "1", "1,2,2", "", "1,", ",1", "1,,2", "NULL"],
    9: ["null", "3,4", "", "a"],
    10: ["null", "5", "5,5"],
    11: ["null", "6", " 6"],
    12: ["17", "", "17 ", "17\r", "x"],
}


def random_lines(n, seed=5):
    rnd = random.Random(seed)
    lines = []
    for _ in range(n):
        fields = [rnd.choice(PIECES[i]) if rnd.random() < 0.3 else PIECES[i][0] for i in range(13)]
        roll = rnd.random()
        if roll < 0.05:
            fields = fields[:12]
        elif roll < 0.1:
            fields.insert(5, "extra")
        line = "_".join(fields)
        if rnd.random() < 0.1:
            line += rnd.choice(["\r", "\r\r", " ", "\n"])
        lines.append(line)
    return lines


def test_action_line_rules(spark):
    lines = random_lines(3000)
    df = spark.createDataFrame(list(enumerate(lines)), "record_id bigint, line string")
    got = {r.record_id: r.reason for r in tag_action_lines(df).collect()}
    want = {i: expected_reason(line) for i, line in enumerate(lines)}
    assert sum(1 for v in want.values() if v is None) > 200
    assert got == want
