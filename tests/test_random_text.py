"""Fuzz tests comparing text jobs with Python's own parsers on random mixes of edge-case tokens.

All input text is synthetic, and much of it is deliberately malformed.
"""

import csv
import json
import random
import re
from collections import Counter
from datetime import date

from martkit.analytics.accounts import account_name_forms
from martkit.parsing.flights import daily_flight_delays
from martkit.parsing.lines import text_roundtrip_check
from martkit.parsing.profiles import json_profiles_ingest, json_schema_discovery
from martkit.parsing.web import LOG_LINE_PATTERN, url_parameters, web_log_usage
from martkit.sources.formats import trips_format_roundtrip
from tests.compare import assert_rows_equal
from tests.tables import write_tables

SPECIAL_TOKENS = [
    " ",
    "\t",
    "\r",
    "\n",
    "\0",
    "\x1e",
    "\x85",
    "\u2028",
    "\ufeff",
    "\\",
    "#",
    "é",
    "😀",
    "$1",
]


def generate_random_strings(tokens, count, max_tokens=6):
    rng = random.Random(count)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_flight_record_parsing(spark, tmp_path):
    rng = random.Random(1)
    remarks = generate_random_strings([*SPECIAL_TOKENS, ",", '"', "a"], 3000, 3)
    delays = [
        "",
        "NA",
        "na",
        "5",
        "+5",
        "-007",
        " 5",
        "5 ",
        "1.0",
        "٣",
        "1234567890",
        *["9"] * 20,
    ]
    lines, expected, invalid_count = [], [], 0
    for i, remark in enumerate(remarks):
        day = date.fromordinal(737_000 + i)
        fields = [
            str(day),
            remark,
            "1",
            "XYZ",
            *rng.choices(delays, k=2),
            "0",
            remark,
            "",
        ]
        fields = fields[: rng.choice([7, 8, 8, 8, 8, 9])]
        quoted = [
            (
                '"' + field.replace('"', '""') + '"'
                if re.search('[",\r\n]', field) or rng.random() < 0.2
                else field
            )
            for field in fields
        ]
        lines.append(",".join(quoted))
        assert next(csv.reader(lines[-1:])) == fields
        if len(fields) == 8 and all(
            re.fullmatch("NA||[+-]?[0-9]{1,9}", f) for f in fields[4:6]
        ):
            expected.append(
                (day, 1, *(None if f in ("", "NA") else int(f) for f in fields[4:6]))
            )
        else:
            invalid_count += 1
    actual_df = daily_flight_delays(
        spark, write_tables(tmp_path, flight_lines=enumerate(lines))
    )
    assert_rows_equal(actual_df, [*expected, (None, invalid_count, None, None)])


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_json_type(value):
    type_names = {
        bool: "boolean",
        float: "double",
        str: "string",
        dict: "struct",
        list: "array",
    }
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return type_names.get(type(value))


def test_json_profile_ingestion_and_schema_discovery(spark, tmp_path):
    values = """null true True 0 -0 01 +1 1. 1.0 1e2 1E400 NaN -Infinity "7" 'x' "\\x" "\\u0000" []
        [1,] [[]] {} {"a":1,} /**/1 9223372036854775807 9223372036854775808""".split() + [
        "9" * 60
    ]
    names = [
        "visits",
        "verified",
        "address",
        "aka",
        "visit\\u0073",
        "VISITS",
        "",
        "a.b",
    ]
    texts = [f'{{"{name}":{value}}}' for name in names for value in values]
    texts += [f'{{"only{i}":{value}}}' for i, value in enumerate(values)]
    for token in [*SPECIAL_TOKENS, "\f", "\v", ",", "}", "{}", ',"seal":1']:
        texts += [token, token + "{}", "{}" + token, f'{{"note":"{token}"}}']
    data_dir = write_tables(
        tmp_path,
        accounts=[
            {"account_id": i, "profile_json": text} for i, text in enumerate(texts)
        ],
    )

    def get_expected_status(text):
        schema = {
            "visits": "bigint",
            "verified": "boolean",
            "address": "struct",
            "aka": "array",
        }
        if (fields := parse_json_object(text)) is None:
            return "corrupt" if text.strip(" \t\n\r\f\v") else "missing"
        is_valid = all(
            get_json_type(fields.get(name)) in (None, dtype)
            for name, dtype in schema.items()
        )
        return "ok" if is_valid else "corrupt"

    actual_df = json_profiles_ingest(spark, data_dir).select("account_id", "status")
    assert_rows_equal(actual_df, enumerate(map(get_expected_status, texts)))

    field_types = {}
    for text in texts:
        for name, value in (parse_json_object(text) or {}).items():
            field_types.setdefault(name, []).extend(
                filter(None, [get_json_type(value)])
            )
    expected = [
        (n, t[0] if len(set(t)) == 1 else "string", len(t))
        for n, t in field_types.items()
    ]
    assert_rows_equal(json_schema_discovery(spark, data_dir), expected)


def test_access_log_parsing(spark, tmp_path):
    valid_line = '10.0.0.1 - "u" [01/Jun/2021:00:00:00 +0000] "GET /" 200 12 "-" "x"'
    lines = [
        valid_line[:offset] + token + valid_line[offset + skipped :]
        for offset in range(len(valid_line) + 1)
        for token in [*SPECIAL_TOKENS, '"', "-", "٣"]
        for skipped in (0, 1)
    ]
    hits, sizes = Counter(), Counter()
    for line in lines:
        parsed = re.match(LOG_LINE_PATTERN, line, re.ASCII)
        key = (
            parsed.group(1, 3, 5)
            if parsed and parsed[3] != '"-"'
            else (None, None, None)
        )
        hits[key] += 1
        sizes[key] += int(parsed[7]) if parsed and parsed[7].isdigit() else 0
    actual_df = web_log_usage(
        spark, write_tables(tmp_path, access_log=enumerate(lines))
    )
    assert_rows_equal(actual_df, [(*key, hits[key], sizes[key]) for key in hits])


def test_url_parameter_parsing(spark, tmp_path):
    urls = generate_random_strings([*SPECIAL_TOKENS, *"??&&&&==aaaA"], 2000, 14)
    expected = []
    for view_id, url in enumerate(urls):
        query = url.partition("#")[0].partition("?")[2]
        params = [param.partition("=") for param in query.split("&") if param]
        last_position = {name: position for position, (name, _, _) in enumerate(params)}
        expected += [
            (
                view_id,
                position,
                name,
                value if separator else None,
                last_position[name] == position,
            )
            for position, (name, separator, value) in enumerate(params)
        ] or [(view_id, None, None, None, None)]
    views = [{"view_id": view_id, "url": url} for view_id, url in enumerate(urls)]
    assert_rows_equal(
        url_parameters(spark, write_tables(tmp_path, page_views=views)), expected
    )


def test_name_normalization(spark, tmp_path):
    names = generate_random_strings([*SPECIAL_TOKENS, *"aÖÉßİıΣǆŉ-'"], 2000)
    expected = []
    for i, name in enumerate(names):
        clean = re.sub("[ \t]+", " ", name).strip(" ")
        title = " ".join(
            word[:1].upper() + word[1:].lower() for word in clean.split(" ")
        )
        search_key = clean.lower().replace("é", "e").replace("ö", "o")
        forms = [
            clean,
            clean.upper(),
            title,
            search_key,
            clean.rpartition(" ")[2],
            len(clean),
        ]
        expected.append((i, *(form if clean else None for form in forms)))
    accounts = [{"account_id": i, "full_name": name} for i, name in enumerate(names)]
    actual_df = account_name_forms(spark, write_tables(tmp_path, accounts=accounts))
    assert_rows_equal(actual_df.select(actual_df.columns[:7]), expected)


def test_round_trips_preserve_text(spark, tmp_path):
    texts = [
        "\ufeff first",
        *generate_random_strings([*SPECIAL_TOKENS, ",", '"', "a"], 2000, 4),
    ]
    data_dir = write_tables(
        tmp_path,
        chat_lines=[{"line": text} for text in texts],
        yellow_trips=[
            {"store_and_fwd_flag": t, "file_date": date(2021, 1, 1)} for t in texts
        ],
    )
    changes_df = trips_format_roundtrip(spark, data_dir).select(
        "file_format", "changed_rows"
    )
    assert_rows_equal(
        changes_df, [(name, 0) for name in ("csv", "json", "orc", "parquet")]
    )
    assert text_roundtrip_check(spark, data_dir).first().agree
