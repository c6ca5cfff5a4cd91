"""Tests for reading and validating delivered files. All input lines, including malformed ones, are synthetic."""

import gzip
import json
import random
from datetime import datetime

from daytally.sources import deliveries
from tests.compare import collect_sorted_rows
from tests.rows import create_lines_df

VALID_TIME = "2024-02-12 10:00:00"

BAD_TIMES = [
    "",
    "2023-02-29 00:00:00",
    "0000-01-01 00:00:00",
    "2024-02-12 24:00:00",
    "2024-02-12 23:59:60",
    "2024-02-12T10:00:00",
    "2024-2-12 10:00:00",
    "2024-02-12",
    f"{VALID_TIME}.5",
    f" {VALID_TIME}",
    "13.02.2024 08:40",
]
BAD_INTEGERS = [
    "",
    "-",
    "+1",
    " 1",
    "1 ",
    "1.0",
    "1e2",
    "0x1",
    "nan",
    "١",
    "2147483648",
    "-2147483649",
]


def make_feed_line(
    time=VALID_TIME, user="1", action="view", gender="1", os="iOS", age="30", post="7"
):
    return "\t".join([time, user, action, gender, os, age, post])


def get_line_statuses(spark, validate, lines):
    status_by_id = dict(
        validate(create_lines_df(spark, list(lines)))
        .select("line_id", "status")
        .collect()
    )
    return {line: status_by_id[line_id] for line_id, line in enumerate(lines)}


def events(spark, validate, *lines):
    return [
        row[1:]
        for row in collect_sorted_rows(
            validate(create_lines_df(spark, list(lines))).drop(
                "file_name", "line", "status"
            )
        )
    ]


def test_feed_line_validation_statuses(spark):
    expected = {
        make_feed_line(): "ok",
        "time\tuser_id\taction\tgender\tos\tage\tpost_id": "header",
        "": "bad_shape",
        make_feed_line() + "\t": "bad_shape",
        make_feed_line()[:25]: "bad_shape",
        make_feed_line(time="never", age="old"): "bad_time",
        make_feed_line(user=str(2**63)): "bad_number",
        make_feed_line(post="7\n"): "bad_number",
        make_feed_line(post="7\r"): "bad_number",
        **{make_feed_line(time=text): "bad_time" for text in BAD_TIMES},
        **{make_feed_line(age=text): "bad_number" for text in BAD_INTEGERS},
    }
    assert (
        get_line_statuses(spark, deliveries.validate_feed_lines, expected) == expected
    )


def test_parses_feed_values(spark):
    assert events(
        spark,
        deliveries.validate_feed_lines,
        make_feed_line(
            "0001-01-01 00:00:00", str(-(2**63)), "", "-0", ' "i\\OS" ', "007", "0" * 30
        ),
        make_feed_line("2024-03-10 02:30:00", *[r"\N"] * 6),
        make_feed_line(age="x"),
    ) == [
        (datetime.min, -(2**63), "", 0, ' "i\\OS" ', 7, 0),
        (datetime(2024, 3, 10, 2, 30), *[None] * 6),
        (None,) * 7,
    ]


def test_message_line_validation_statuses(spark):
    non_object_lines = [
        "",
        " ",
        "null",
        "1",
        '"x"',
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'age':1}",
    ]
    nonstandard_json_lines = [
        '{"age":1,}',
        '{"age":007}',
        '{"age":NaN}',
        "{age:1}",
        '{"os":"a\tb"}',
        '{"age":1}//',
    ]
    expected = {
        **dict.fromkeys(
            ["{}", ' {"age":null} ', '{"AGE":"x","client":{"age":"x"}}'], "ok"
        ),
        **dict.fromkeys(non_object_lines + nonstandard_json_lines, "bad_shape"),
        **dict.fromkeys(
            [
                '{"time":1707800000}',
                f'{{"time":["{VALID_TIME}"]}}',
                '{"age":"x","time":"x"}',
            ],
            "bad_time",
        ),
        **{f'{{"time":"{text}"}}': "bad_time" for text in BAD_TIMES},
        **{f'{{"age":"{text}"}}': "bad_value" for text in BAD_INTEGERS},
        **{
            f'{{"age":{text}}}': "bad_value"
            for text in ("27.0", "1e1", "true", "[1]", "{}", 2**31)
        },
        **{f'{{"os":{text}}}': "bad_value" for text in ("14", "false", '["iOS"]')},
        f'{{"reciever_id":{2**63}}}': "bad_value",
    }
    assert (
        get_line_statuses(spark, deliveries.validate_message_lines, expected)
        == expected
    )


def test_oversized_ignored_fields_do_not_invalidate_message(spark):
    digits = "9" * 1001
    expected = {
        f'{{"age":1,"extra":{digits}}}': "ok",
        '{"age":1,"extra":' + '[{"a":' * 1500 + "1" + "}]" * 1500 + "}": "ok",
        f'{{"{"k" * 60_000}":1,"{"j" * 60_000}":1,"age":1}}': "ok",
        json.dumps({"age": 1, "extra": ['"quoted" ' * 100_000, *range(100_000)]}): "ok",
        f'{{"age":{digits}}}': "bad_value",
        '{"extra":' + "[" * 1500 + "]" * 1499 + "}}": "bad_shape",
    }
    assert list(
        get_line_statuses(spark, deliveries.validate_message_lines, expected).values()
    ) == list(expected.values())


def test_json_validation_matches_python_parser_on_fuzzed_lines(spark):
    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    rng, lines = random.Random(1), set()
    for _ in range(3000):
        chars = list('{"a": [1, {"b": "x\\n{", "c": []}, -2.5e3], "d": {}, "e": true}')
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                ["", "", "[]", "null", *'{}[]:,"\\0sv \t']
            )
        lines.add("".join(chars))
    statuses = get_line_statuses(spark, deliveries.validate_message_lines, lines)
    assert (
        {line for line in lines if statuses[line] == "ok"}
        == set(filter(is_json_object, lines))
        != set()
    )


def test_parses_message_values(spark):
    assert events(
        spark,
        deliveries.validate_message_lines,
        f'{{"age":"-01","os":"\\uff49 \\"","reciever_id":{2**63 - 1},"time":"{VALID_TIME}","user_id":"5","gender":0}}',
        '{"\\u006fs":"null","receiver_id":3}',
    ) == [
        (datetime(2024, 2, 12, 10), 5, 2**63 - 1, 0, 'ｉ "', -1),
        (None, None, None, None, "null", None),
    ]


def test_read_lines_includes_source_file_name(spark, tmp_path):
    (tmp_path / "50% a+b.tsv").write_bytes(b"one\n\ntwo\r\n")
    (tmp_path / "packed.tsv.gz").write_bytes(gzip.compress(b"three"))
    create_lines_df(spark, ["four"], "in parts: 1+1%").drop(
        "line_id"
    ).write.partitionBy("file_name").text(f"{tmp_path}/more")
    assert collect_sorted_rows(deliveries.read_lines(spark, str(tmp_path))) == [
        ("50% a+b.tsv", ""),
        ("50% a+b.tsv", "one"),
        ("50% a+b.tsv", "two\r"),
        ("in parts: 1+1%", "four"),
        ("packed.tsv.gz", "three"),
    ]
