"""Parsing landed move CSV lines and quarantining dirty ones. Lines are made up."""

from dropstat.sources.csv_lines import parse_move_lines, quarantined_lines

F1 = "landing/moves/dt=2026-01-01/moves_000_00000.csv"
LINES = [
    "game_id,player_id,move_number,column,result",
    "c1,7,1,3,",
    '"c1",8,2,2,win',
    "c2, 9,1,1,",
    "c2,x,2,1,",
    "c2,10,1.5,1,",
    "c3,11,1,99999999999,",
    "c3,12,2",
    "c3,13,3,4,draw,extra",
    "",
    "game_id,player_id,move_number,column,result",
    "c4,,1,2,",
    "c1,7,1,3,",
    '"c5,x",14,1,2,"a ""b"", c"',
    ',"15",1,"2",',
]


def lines_df(spark):
    rows = [(F1, i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_parse_binds_by_position_and_nulls_bad_fields(spark):
    got = {r.line_number: tuple(r)[2:] for r in parse_move_lines(lines_df(spark)).collect()}
    assert got == {
        2: ("c1", 7, 1, 3, None),
        3: ("c1", 8, 2, 2, "win"),
        4: ("c2", None, 1, 1, None),
        5: ("c2", None, 2, 1, None),
        6: ("c2", 10, None, 1, None),
        7: ("c3", 11, 1, None, None),
        8: ("c3", 12, 2, None, None),
        9: ("c3", 13, 3, 4, "draw"),
        12: ("c4", None, 1, 2, None),
        13: ("c1", 7, 1, 3, None),
        14: ("c5,x", 14, 1, 2, 'a ""b"", c'),
        15: (None, 15, 1, 2, None),
    }


def test_quarantine_reasons(spark):
    got = {r.line_number: r.reason for r in quarantined_lines(lines_df(spark)).collect()}
    assert got == {
        4: "bad_integer", 5: "bad_integer", 6: "bad_integer", 7: "bad_integer",
        8: "field_count", 9: "field_count", 12: "missing_field", 15: "missing_field",
    }


def _python_parse(rows):
    import re

    plain = re.compile(r"^-?[0-9]+$")

    def as_int(text):
        if text is None or not plain.match(text):
            return None
        value = int(text)
        return value if -(2**31) <= value < 2**31 else None

    headers = {f: line for f, n, line in rows if n == 1}
    parsed, bad = [], []
    for f, n, line in rows:
        if n == 1 or line.strip() == "" or line == headers.get(f):
            continue
        fields = [x[1:-1] if len(x) >= 2 and x.startswith('"') and x.endswith('"') else x for x in line.split(",")]
        get = [fields[i] if i < len(fields) and fields[i] != "" else None for i in range(5)]
        parsed.append((f, n, get[0], as_int(get[1]), as_int(get[2]), as_int(get[3]), get[4]))
        if len(fields) != 5:
            bad.append((f, n, line, "field_count"))
        elif any(fields[i] == "" for i in range(4)):
            bad.append((f, n, line, "missing_field"))
        elif any(as_int(fields[i]) is None for i in (1, 2, 3)):
            bad.append((f, n, line, "bad_integer"))
    return parsed, bad


def test_real_lines_match_python(spark, data_dir):
    import pyarrow.parquet as pq

    for scale in ("sf0.01", "odd"):
        path = f"{data_dir}/{scale}/move_csv_lines.parquet"
        rows = [(r["file_name"], r["line_number"], r["line"]) for r in pq.read_table(path).to_pylist()]
        parsed, bad = _python_parse(rows)
        lines = spark.read.parquet(path)
        assert sorted(map(tuple, parse_move_lines(lines).collect()), key=repr) == sorted(parsed, key=repr)
        assert sorted(map(tuple, quarantined_lines(lines).collect())) == sorted(bad)
