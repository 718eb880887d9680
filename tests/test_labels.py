"""Code-list extraction follows the program file's line rules exactly."""

import pytest

from starmart.plans import labels

# Lines inside a list, made up for the test and written out so whitespace is visible;
# None means no row.
LINE_CASES = [
    ("  1 = Business", ("1", "Business")),
    ("\t'AAA'\t=\t'ALPHA, AK   '", ("AAA", "ALPHA, AK")),
    ("'BBB' = 'BRAVO (EAST), TX'", ("BBB", "BRAVO (EAST  TX")),
    ("'CC ' = 'ONE,,TWO'", ("CC ", "ONE TWO")),
    ("'DDD' = 'SAN JOSÉ, CR'", ("DDD", "SAN JOSÉ, CR")),
    ("'EEE' = 'INT''L FIELD'", ("EEE", "INT''L FIELD")),
    ("'FFF' =", ("FFF", "")),
    ("'GGG' = 'A=B'", None),
    ("value codes", None),
    ("/* 7 = hidden */", None),
    ("\\% 7 = hidden", None),
    ("  /* 8 = shown */", ("/* 8", "shown */")),
    ("% 9 = shown", ("% 9", "shown")),
]


def _source(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")


def test_line_rules(spark):
    lines = ["/* LIST - codes */"] + [c for c, _ in LINE_CASES] + [";"]
    got = labels.extract_label_list(_source(spark, lines), "LIST").orderBy("position").collect()
    expected = [row for _, row in LINE_CASES if row is not None]
    assert [(r.code, r.label) for r in got] == expected
    assert [r.position for r in got] == list(range(1, len(expected) + 1))


def test_carriage_returns_and_marker_mid_line(spark):
    lines = ["junk before", "x /* LIST */ 1 = 'A'\r", "2 = 'B'\r", "3 = 'C'; 4 = 'D'", "5 = 'E'"]
    got = labels.extract_label_list(_source(spark, lines), "LIST").orderBy("position").collect()
    assert [(r.code, r.label) for r in got] == [("LIST */ 1", "A"), ("2", "B"), ("3", "C")]


def test_semicolon_inside_label_ends_the_list(spark):
    lines = ["LIST", "1 = 'A;B'", "2 = 'C'", ";"]
    got = labels.extract_label_list(_source(spark, lines), "LIST").collect()
    assert [(r.code, r.label) for r in got] == [("1", "A")]


def test_repeated_code_is_kept(spark):
    lines = ["LIST", "1 = 'A'", "1 = 'B'", ";"]
    got = labels.extract_label_list(_source(spark, lines), "LIST").orderBy("position").collect()
    assert [(r.code, r.label) for r in got] == [("1", "A"), ("1", "B")]


@pytest.mark.parametrize("lines", [["no marker here", ";"], ["LIST", "1 = 'A'"]])
def test_missing_marker_or_terminator_fails(spark, lines):
    with pytest.raises(Exception, match="LIST"):
        labels.extract_label_list(_source(spark, lines), "LIST").collect()


def test_integer_codes(spark):
    lines = ["I94VISA", " 1 = Business", "  /* 2 = x */", "1.5 = Odd", "99999999999 = Big", ";"]
    got = labels.visa_dim(_source(spark, lines)).collect()
    assert [r.visa_category_id for r in got] == [1, None, None, None]


def test_label_text_file_lines(spark, tmp_path):
    # a made-up code-list file with mixed line ends
    path = tmp_path / "labels.txt"
    path.write_bytes(b"/* I94VISA codes */\r\nvalue visa\r\n  1 = Business\r2 = Pleasure\n3 = Student\n;\n")
    from starmart.sources.label_text import read_label_text

    lines = read_label_text(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines][:5] == [
        (1, "/* I94VISA codes */"), (2, "value visa"), (3, "  1 = Business"), (4, "2 = Pleasure"), (5, "3 = Student"),
    ]
    got = labels.visa_dim(read_label_text(spark, str(path))).collect()
    assert [(r.visa_category_id, r.visa_category_name) for r in got] == [(1, "Business"), (2, "Pleasure"), (3, "Student")]
