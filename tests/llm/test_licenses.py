import itertools
import re

import pyarrow as pa
import pytest

from statlake.llm.license_templates import TEMPLATES
from statlake.llm.licenses import TemplateAutomaton, scan_licenses
from statlake.llm.queries import license_labels
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    split_normalized_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import tuples

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "distributed under the terms of the\nMIT licence": {"mit"},
    "Released under the old MIT License.": set(),
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "Licensed under the Apache License, Version 1.1.": set(),
    "This work is licensed under the GNU General Public License, version 3.": {
        "gpl",
        "gpl-3.0",
    },
    "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": {
        "gpl",
        "lgpl-2.1",
    },
    "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
    "Creative Commons Attribution-ShareAlike": {"cc-by-sa"},
    "acc by all rights": set(),
}


def expected_phrase_report(text):
    words = split_normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def fill_template(template):
    text = re.sub(r'<<var;[^>]*match="([^|"]*)[^>]*>>', r"\1", template)
    text = re.sub(r'<<var;[^>]*words="1">>', "1.", text)
    return re.sub(
        "<<[^>]*>>", " ", re.sub("<<var[^>]*>>", "Example Widgets, Inc.", text)
    )


def labels_by_text(spark, texts):
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)), keep=["text"]
    )
    return {
        row.text: {match.label for match in row.matches} for row in scanned_df.collect()
    }


def test_key_phrases_match_brute_force_search(spark, sample, folder_of):
    rows = EDGE_CASE_ROWS + [
        (row["doc_id"], row["text"]) for row in sample["documents"]
    ]
    rows += [
        (1, "all rights"),
        (2, "reserved CC"),
        (3, "by cc cc_BY cc\nby écc by"),
        (4, f"{generate_text(0, 30_000)} cc by"),
    ]
    result_df = license_labels(
        spark,
        folder_of(
            documents=with_clashing_columns(create_documents_df(spark, rows)).coalesce(
                1
            )
        ),
    )
    assert tuples(result_df.drop("labels", "score")) == to_sorted_tuples(
        (doc_id, *expected_phrase_report(text)) for doc_id, text in rows
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_labels_license_notices(spark):
    assert labels_by_text(spark, NOTICES) == NOTICES


def test_templates_match_own_text_unless_required_word_changes(spark):
    expected = {
        f"{generate_text(0, 20)} {fill_template(template)} {generate_text(1, 20)}": label
        for label, template in TEMPLATES
    }
    assert all(
        expected[text] in labels
        for text, labels in labels_by_text(spark, expected).items()
    )
    modified_texts = [
        text.replace("IN NO EVENT", "IN EVERY EVENT")
        for text in expected
        if "IN NO EVENT" in text
    ]
    assert len(modified_texts) == 4 and not any(
        labels_by_text(spark, modified_texts).values()
    )


def test_reports_match_once_with_span_and_coverage(spark):
    (row,) = scan_licenses(
        create_documents_df(spark, [(1, "a b c d")]),
        [("x", "<<beginOptional>>b<<endOptional>> c")],
    ).collect()
    assert (row.matches, row.coverage) == ([("x", 1, 3)], 0.5)


def test_automaton_matches_equivalent_regex():
    nested_optional = (
        "<<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>"
    )
    template = f'a {nested_optional} <<var;words="2">> <<var;match="a b|c">>'
    automaton = TemplateAutomaton([("x", template)])
    for words in itertools.product("abcz", repeat=7):
        match_lengths = [
            n
            for n in range(8)
            if re.fullmatch("a(bc?)?.{0,2}(ab|c)", "".join(words[:n]))
        ]
        symbols = automaton.symbols_of(pa.array(words, pa.binary()))
        assert automaton.longest_matches(symbols) == [
            ("x", length) for length in match_lengths[-1:]
        ]
        assert not match_lengths or 0 in automaton.possible_starts(symbols)


def test_wildcard_matches_bounded_number_of_words(spark):
    template = 'by <<var;name="holder";original="the author";match=".{0,200}">> only'
    documents_df = create_documents_df(
        spark,
        [(1, "by Example Widgets, Inc. only"), (2, f"by {generate_text(0, 50)} only")],
    )
    assert tuples(scan_licenses(documents_df, [("x", template)]).select("matches")) == [
        ([],),
        ([("x", 0, 5)],),
    ]


@pytest.mark.parametrize(
    "template",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        '<<var;words="3">>',
        'a <<var;match="(b|c)+">>',
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError, match="template"):
        TemplateAutomaton([("x", template)])
