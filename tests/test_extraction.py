"""Tests for extracting embedded JSON from HTML pages. All markup, including the malformed cases, is synthetic."""

import json
import random
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from tests.builders import make_response
from tests.compare import collect_sorted_rows
from whistlebook.operators.pages import extraction
from whistlebook.sources.constants import create_literal_df


def main(body, attributes='id="__NEXT_DATA__"'):
    return f"<script {attributes}>{body}</script>"


def other_json_script(body):
    return main(body, 'type="application/json"')


EMPTY_RESULT = (None, [])

PAGE_CASES = {
    "plain": (
        f"<html><body>{main('{}')}<script>var a = 1;</script></body></html>",
        ("{}", []),
    ),
    "no script": ("<html><body>sin datos</body></html>", EMPTY_RESULT),
    "null page": (None, EMPTY_RESULT),
    "empty page": ("", EMPTY_RESULT),
    "page that starts with a bracket": (f">{other_json_script(1)}", (None, ["1"])),
    "body kept verbatim": (
        main(' {"a" : "\\u00f1ñ"}\n'),
        (' {"a" : "\\u00f1ñ"}\n', []),
    ),
    "any JSON type": (
        main("null")
        + other_json_script('"x"')
        + other_json_script("[1]")
        + other_json_script("-0.5e3"),
        ("null", ['"x"', "[1]", "-0.5e3"]),
    ),
    "second main script is another": (
        main(1) + main(2, 'id="__NEXT_DATA__" type="application/json"') + main(3),
        ("1", ["2"]),
    ),
    "no stand-in for a bad main": (
        main("{") + main(2, 'type="application/json" id="__NEXT_DATA__"'),
        (None, ["2"]),
    ),
    "empty main": (main("") + other_json_script(2), (None, ["2"])),
    "upper case": (
        "<SCRIPT TYPE=text/plain ID = '__NEXT_DATA__' >1</SCRIPT >",
        ("1", []),
    ),
    "unquoted": (
        "<script\nid=__NEXT_DATA__>1</script><script type=application/json>2</script>",
        ("1", ["2"]),
    ),
    "bracket in a value": (main(1, 'title="a > b" id="__NEXT_DATA__"'), ("1", [])),
    "values keep their case": (
        main(1, 'id="__next_data__"') + main(2, 'type="Application/JSON"'),
        EMPTY_RESULT,
    ),
    "look-alike attribute": (
        main(1, 'data-id="__NEXT_DATA__" data-type="application/json"'),
        EMPTY_RESULT,
    ),
    "attribute inside a value": (
        main(1, """title=' id="__NEXT_DATA__" '"""),
        EMPTY_RESULT,
    ),
    "look-alike values": (
        main(1, 'type="application/ld+json"') + main(2, "id=__NEXT_DATA__2"),
        EMPTY_RESULT,
    ),
    "look-alike tag": ('<scripts id="__NEXT_DATA__">1</scripts>', EMPTY_RESULT),
    "in a comment": (f"<!-- {main(1)} -->{main(2)}", ("2", [])),
    "comment opener in a script": (
        f'<script>"<!--"</script>{main(1)}<!-- -->',
        ("1", []),
    ),
    "script in an attribute": (f"<a title='{main(1)}'>{main(2)}", ("2", [])),
    "markup in the body": (
        main('{"a": "<b>x</b> <!-- y"}'),
        ('{"a": "<b>x</b> <!-- y"}', []),
    ),
    "cut in the body": (
        other_json_script(1) + '<script id="__NEXT_DATA__">{"a": [1, ',
        (None, ["1"]),
    ),
    "cut in the tag": (other_json_script(1) + '<script id="__NEXT_DA', (None, ["1"])),
    "repeated keys": (main('{"a": 1, "a": 2}'), ('{"a": 1, "a": 2}', [])),
    "very long": (
        f"{'<p>x</p>' * 50_000}{main(json.dumps(['<'] * 50_000))}",
        (json.dumps(["<"] * 50_000), []),
    ),
}

INVALID_JSON = [
    "",
    " ",
    "{'a': 1}",
    '{"a": 1};',
    '{"a": 1} {}',
    "{},{}",
    "1,2",
    "1]",
    "{}]",
    "[1,]",
    "NaN",
    "01",
    "{a: 1}",
]
INVALID_JSON += [
    '{"a": NaN}',
    '{"a": "\t"}',
    '{"a": "\\x"}',
    '{"a": 1}, "b": 2',
    "/* */ 1",
    "tru",
]
PAGE_CASES |= {
    f"not JSON: {body}": (main(body) + other_json_script(body), EMPTY_RESULT)
    for body in INVALID_JSON
}


def extract_blobs_by_page(spark, pages):
    df = create_literal_df(spark, list(pages.items()), "name string, html string")
    rows = extraction.with_embedded_json(df, F.col("html")).collect()
    return {row.name: (row.next_data, row.other_json_scripts) for row in rows}


@pytest.fixture(scope="module")
def extracted(spark):
    return extract_blobs_by_page(
        spark, {name: html for name, (html, _) in PAGE_CASES.items()}
    )


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_embedded_json(extracted, name):
    assert extracted[name] == PAGE_CASES[name][1]


class ScriptParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.scripts = []

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.scripts.append({**dict(reversed(attrs)), "body": ""})

    def handle_data(self, data):
        if self.cdata_elem == "script":
            self.scripts[-1]["body"] += data


def reference_extract_blobs(html):
    def is_valid_json(script):
        try:
            json.loads(script["body"])
        except ValueError:
            return False
        return True

    parser = ScriptParser()
    parser.feed(html)
    next_data = next(
        (script for script in parser.scripts if script.get("id") == "__NEXT_DATA__"),
        None,
    )
    other_scripts = [
        s
        for s in parser.scripts
        if s is not next_data
        and s.get("type") == "application/json"
        and is_valid_json(s)
    ]
    return next_data["body"] if next_data and is_valid_json(next_data) else None, [
        script["body"] for script in other_scripts
    ]


def test_matches_reference_html_parser_on_random_pages(spark):
    rng = random.Random(7)
    attributes = [
        'id="__NEXT_DATA__"',
        "ID='__NEXT_DATA__'",
        "id=x",
        "type=application/json",
        "defer",
        'a=">"',
    ]
    attributes += [
        'TYPE = "application/json"',
        'type="module"',
        """b='id="__NEXT_DATA__"'""",
    ]
    bodies = ["{}", '{"a": ["<p>", 1]}', "7", "", "[1", "a < b", " true ", '"-->"']

    def generate_fragment():
        script = main(
            rng.choice(bodies), " ".join(rng.sample(attributes, rng.randint(0, 3)))
        )
        return rng.choice(
            [
                script,
                script,
                script,
                "<!-- <script>1</script> -->",
                "<p class='a'>x < y</p>",
                " > ",
            ]
        )

    pages = {
        str(i): "".join(generate_fragment() for _ in range(rng.randint(0, 7)))
        for i in range(500)
    }
    assert extract_blobs_by_page(spark, pages) == {
        name: reference_extract_blobs(html) for name, html in pages.items()
    }


@pytest.fixture
def responses(make_inputs):
    success_fields = {"http_status": 200, "error": "ignored"}
    three_blobs = (
        main('{"b": 1, "\\u00e1": 2, "b": 3}')
        + other_json_script("[]")
        + other_json_script("{}")
    )
    rows = [
        *[make_response(1, "both", 0, html=three_blobs, **success_fields)] * 2,
        make_response(
            2,
            "",
            0,
            url="https://a.example/x y/",
            html=main("{") + other_json_script(" null"),
            **success_fields,
        ),
        make_response(3, "bare", 0, html="", **success_fields),
        make_response(4, "missing", 0, http_status=404, html=main('"gone"')),
        make_response(5, "down", 0, html="left over"),
    ]
    return make_inputs(match_responses=rows).read("match_responses")


def test_builds_raw_records(responses):
    records = extraction.build_raw_records(responses).withColumn(
        "has_page", F.col("raw_html").isNotNull()
    )
    assert collect_sorted_rows(
        records, "seq", "partido_natural_key", "has_page", "extraction_method", "error"
    ) == [
        (1, "both", True, "next_data", None),
        (2, "https://a.example/x y/", True, "other_json_scripts", None),
        (3, "bare", True, None, None),
        (4, "missing", True, None, None),
        (5, "down", False, None, "timed out"),
    ]
    assert [
        text and json.loads(text)
        for _, text in collect_sorted_rows(records, "seq", "payload_json")
    ] == [
        {"next_data": {"b": 3, "á": 2}, "other_json_scripts": [[], {}]},
        {"other_json_scripts": [None]},
        None,
        None,
        None,
    ]


def test_profile_includes_all_responses_regardless_of_status(responses):
    assert collect_sorted_rows(
        extraction.profile_payload_keys(responses).drop("url")
    ) == [
        (1, "next_data", 0, "object", "b,á"),
        (1, "other_json_scripts", 0, "array", None),
        (1, "other_json_scripts", 1, "object", ""),
        (2, "other_json_scripts", 0, "null", None),
        (3, "none", 0, None, None),
        (4, "next_data", 0, "string", None),
        (5, "none", 0, None, None),
    ]
