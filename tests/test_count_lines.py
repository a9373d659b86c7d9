"""Reading earlier word-count output lines."""

from playtally.sources import count_lines


def test_valid_and_rejected_lines(spark):
    lines = ["w\t5", "w\t5\t", "\t7", "big\t9223372036854775807", "huge\t9223372036854775808",
             "x\t5x", "lone", "", "a\tb\tc", "s\t 5", "p\t+3", "n\t-2", "\t\t", "w\t5\r"]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    valid = {r.line_no: (r.word, r.n) for r in count_lines.read_count_lines(df).collect()}
    rejects = {r.line_no: r.reason for r in count_lines.count_line_rejects(df).collect()}
    assert valid == {1: ("w", 5), 2: ("w", 5), 3: ("", 7), 4: ("big", 9223372036854775807),
                     11: ("p", 3), 12: ("n", -2)}
    assert rejects == {5: "count", 6: "count", 7: "fields", 8: "fields", 9: "fields",
                       10: "count", 13: "fields", 14: "count"}
