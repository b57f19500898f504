"""Tests for license detection. The copyright holders and modified license texts are synthetic."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from slotmetrics.llm import licenses
from slotmetrics.llm.license_templates import default_templates
from slotmetrics.llm.queries import license_scan
from tests.comparing import collect_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower().replace("https", "http"))


def strip_template_markers(template_text):
    return template_text.replace("[[", "").replace("]]", "")


def get_longest_template(name):
    return strip_template_markers(
        max(
            (
                template_text
                for license_id, template_text in default_templates()
                if license_id == name
            ),
            key=len,
        )
    )


def brute_force_best_dice(text, template_text, min_dice):
    """Return the highest Dice coefficient among spans within the length limit that contain all required bigrams."""
    text_bigrams = list(pairwise(tokenize_words(text)))
    template_bigrams = list(pairwise(tokenize_words(template_text)))
    required_bigrams = {
        bigram
        for phrase in re.findall(r"\[\[(.*?)\]\]", template_text)
        for bigram in pairwise(tokenize_words(phrase))
    }
    template_set, best_dice = set(template_bigrams), 0
    for start in range(len(text_bigrams)):
        span_set = set()
        for bigram in text_bigrams[
            start : start + int(len(template_bigrams) * (2 - min_dice) / min_dice)
        ]:
            span_set.add(bigram)
            if required_bigrams <= span_set:
                best_dice = max(
                    best_dice,
                    2
                    * len(span_set & template_set)
                    / (len(span_set) + len(template_set)),
                )
    return best_dice


def perturb_text(rng, template_text):
    """Randomly delete or insert words, and add random sentence, line and paragraph breaks."""
    edit_rate = rng.choice([0, 0.05, 0.15, 0.3])
    edits = (
        (word, rng.choice(["", f"{word} {generate_text(rng.random(), 1)}"]))
        for word in tokenize_words(template_text)
    )
    words = [
        replacement if rng.random() < edit_rate else word for word, replacement in edits
    ]
    return "".join(
        word + rng.choice([" ", " ", " ", ". ", "\n", "\n\n"]) for word in words
    )


@pytest.mark.parametrize(
    "name, min_dice",
    [
        ("MIT", 0.5),
        ("Unlicense", 0.6),
        ("GPL-3.0", 0.8),
        ("ISC", 0.8),
        ("CC-BY-4.0", 1.0),
    ],
)
def test_pruning_preserves_matches_across_line_and_paragraph_breaks(
    spark, name, min_dice
):
    rng = random.Random(9)
    short_templates = [
        template for template in default_templates() if len(template[1]) < 450
    ]
    template_text = max(
        (
            template_text
            for license_id, template_text in short_templates
            if license_id == name
        ),
        key=len,
    )
    template_pairs = (
        rng.sample([(name, template_text), *rng.sample(short_templates, 2)], 2)
        for _ in range(120)
    )
    texts = [
        " ".join(perturb_text(rng, notice) for _, notice in pair)
        for pair in template_pairs
    ]
    matches_df = licenses.find_licenses(
        make_documents_df(spark, texts), [(name, template_text)], min_dice
    )
    matches_by_id = {row.doc_id: row for row in matches_df.collect()}
    assert 15 < len(matches_by_id) < len(texts)
    for doc_id, text in enumerate(texts):
        best_dice = brute_force_best_dice(text, template_text, min_dice)
        assert best_dice < min_dice or matches_by_id[doc_id].dice >= best_dice
    for doc_id, row in matches_by_id.items():
        span_set, template_set = (
            set(pairwise(tokenize_words(text)))
            for text in (texts[doc_id][row.start : row.end], template_text)
        )
        assert (
            min_dice
            <= row.dice
            == 2 * len(span_set & template_set) / (len(span_set) + len(template_set))
        )


def test_each_template_matches_only_its_license_regardless_of_wrapping(spark):
    cases = []
    for license_id, template_text in default_templates():
        words = tokenize_words(template_text)
        for split_index in range(1, len(words), 1 + len(words) // 20):
            cases.append(
                (
                    f"{generate_text(split_index, 3)} {' '.join(words[:split_index])}\n\n# {' '.join(words[split_index:])}",
                    license_id,
                )
            )
    matches_df = licenses.find_licenses(
        make_documents_df(spark, [text for text, _ in cases])
    )
    assert collect_rows(matches_df, "doc_id", "license", "dice") == [
        (doc_id, name, 1) for doc_id, (_, name) in enumerate(cases)
    ]


def test_shared_boilerplate_alone_does_not_match_a_license(spark):
    cases = {
        "This work is licensed under the\nAcme Proprietary Terms and may not be copied.": [],
        "SPDX-License-Identifier:\nProprietary": [],
        "This work is licensed under the\nGNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "This work is licensed under a Creative Commons Attribution-\nNonCommercial 4.0 International License.": [
            "CC-BY-NC-4.0"
        ],
        "This work is licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        "This work is licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under the GNU General Public License.": [],
        "This work is licensed under CC BY-SA 3.0.": [],
        "Licensed under the Apache License, Version 1.1": [],
        "A secondary licence is the GNU Affero General Public License, Version 3.0, or any later one.": [],
        "You may use it under the terms of the GNU General Public License version 2.": [
            "GPL-2.0"
        ],
    }
    actual = collect_rows(
        licenses.find_licenses(make_documents_df(spark, cases)), "doc_id", "license"
    )
    assert actual == [
        (doc_id, name) for doc_id, names in enumerate(cases.values()) for name in names
    ]


def test_fully_scans_files_with_many_notices_or_paragraphs(spark):
    trailing_notice = "Licensed under the ISC License"
    texts = [
        "Released under the MIT License.\n\n" * 3000,
        "word\n\n" * 20_000,
        f"{get_longest_template('MIT')}\n\n" * 100,
    ]
    matches_df = licenses.find_licenses(
        make_documents_df(spark, [text + trailing_notice for text in texts])
    )
    expected = [("ISC", doc_id, len(text)) for doc_id, text in enumerate(texts)] + [
        ("MIT", 0, 0),
        ("MIT", 2, 0),
    ]
    assert collect_rows(matches_df, "license", "doc_id", "start") == expected


def test_reports_notice_offsets_in_long_texts(spark):
    notices = {
        "MIT": "RELEASED under the MIT Licence",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    }
    text = (
        f"😀 {generate_text(1, 100_000)}. {notices['MIT']} {generate_text(2)}\n"
        + "Line.\n" * 20_000
        + notices["CC-BY-NC-4.0"]
    )
    matches = licenses.find_licenses(make_documents_df(spark, [text])).collect()
    assert {row.license: text[row.start : row.end] for row in matches} == notices


def test_detects_wrapped_license_files_and_source_headers(spark):
    header = textwrap.indent(
        textwrap.fill(get_longest_template("Apache-2.0"), 40), " * "
    )
    texts = [
        f"MIT License\n\nCopyright (c) 2024 Example Org\n\n{get_longest_template('MIT').replace(': ', ':\n\n')}",
        f"/* Copyright 2024 Example Org\n *\n{header}\n *\n */\n{generate_text(1, 300)}",
        get_longest_template("BSD-2-Clause"),
        "Copyright (c) 1999-2024 Example Org, all rights reserved",
    ]
    actual = collect_rows(
        licenses.find_licenses(make_documents_df(spark, texts)), "license", "doc_id"
    )
    assert actual == [
        ("Apache-2.0", 1),
        ("BSD-2-Clause", 2),
        ("LicenseRef-All-Rights-Reserved", 3),
        ("MIT", 0),
    ]


def test_detects_wrapped_notice_inside_longer_paragraph(spark):
    notice = (
        "This work is licensed\n# under the GNU General\n# Public License, version 3"
    )
    text = f"# {generate_text(1, 20)}. {notice}. {generate_text(2, 20)}\n{generate_text(3)}"
    (match,) = licenses.find_licenses(make_documents_df(spark, [text])).collect()
    assert (match.license, match.dice, text[match.start : match.end]) == (
        "GPL-3.0",
        1,
        notice,
    )


def test_detects_multi_paragraph_header_above_code(spark):
    def make_header(name):
        paragraphs = re.split(
            r" (?=\d\. |This software is provided)",
            " ".join(get_longest_template(name).split()),
        )
        return "\n#\n".join(
            textwrap.indent(textwrap.fill(paragraph, 70), "# ")
            for paragraph in paragraphs
        )

    headers = [make_header("BSD-2-Clause"), make_header("BSD-3-Clause")]
    # Insert filler so that no template-length window covers enough of this header to match.
    headers.append(
        headers[0].replace(
            "# This software", f"# {generate_text(1, 60)}\n#\n# This software"
        )
    )
    code = "\n\n".join(
        f"def step_{seed}():\n    return '{generate_text(seed, 3)}'"
        for seed in range(320)
    )
    texts = [
        f"{prefix}# All rights reserved.\n\n{header}\n\n{code}"
        for prefix in ("", f"{code}\n\n")
        for header in headers
    ]
    matches = collect_rows(licenses.find_licenses(make_documents_df(spark, texts)))
    assert [doc_id for doc_id, name, *_ in matches if "Reserved" in name] == list(
        range(6)
    )
    header_matches = [
        (name, dice == 1, texts[doc_id][start:end])
        for doc_id, name, dice, start, end in matches
        if "Reserved" not in name
    ]
    expected_spans = [header.strip("# .") for header in headers]
    assert (
        header_matches
        == list(
            zip(
                ["BSD-2-Clause", "BSD-3-Clause", "BSD-2-Clause"],
                [True, True, False],
                expected_spans,
            )
        )
        * 2
    )


def test_detects_notice_inside_sentence_without_matching_similar_licenses(spark):
    texts = [
        "Released under the MIT License, see LICENSE for details.",
        f"😀 {generate_text(1)} this work is licensed under the GNU General Public Licence, version 3 {generate_text(2)}",
        "Copyright 2024 Example Org, released under the ISC License and licensed under CC BY-SA 4.0 too.",
    ]
    matches = collect_rows(licenses.find_licenses(make_documents_df(spark, texts)))
    assert [
        (name, dice, texts[doc_id][start:end])
        for doc_id, name, dice, start, end in matches
    ] == [
        ("MIT", 1, "Released under the MIT License"),
        (
            "GPL-3.0",
            1,
            "this work is licensed under the GNU General Public Licence, version 3",
        ),
        ("CC-BY-SA-4.0", 1, "licensed under CC BY-SA 4.0"),
        ("ISC", 1, "released under the ISC License"),
    ]


def test_detects_long_license_by_title(spark):
    titles = {
        "GPL-3.0": "    GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007",
        "LGPL-3.0": "    GNU LESSER GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007",
        "MPL-2.0": "Mozilla Public License Version 2.0\n==========",
    }
    matches_df = licenses.find_licenses(
        make_documents_df(
            spark, [f"{title}\n\n{generate_text(1, 3000)}" for title in titles.values()]
        )
    )
    assert collect_rows(matches_df, "doc_id", "license") == list(enumerate(titles))


def test_handles_edge_case_rows_and_ties(spark):
    texts = [None, "", "keep", "You need a license to drive."]
    texts += [(7, "keep out"), (7, "keep out"), (None, "x. Keep out. keep out")]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts))
    matches_df = licenses.find_licenses(
        documents_df, [("B", "Keep out"), ("A", "keep, out"), ("Short", "keep")]
    )
    assert collect_rows(matches_df) == [
        (None, "ambiguous(A|B)", 1, 3, 11),
        (7, "ambiguous(A|B)", 1, 0, 8),
    ]
    assert (
        licenses.find_licenses(documents_df).collect()
        == licenses.find_licenses(documents_df, []).collect()
        == []
    )


def test_job_includes_document_with_null_id(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(None, "Released under the MIT License."), (1, generate_text(1))],
    )
    assert collect_by_id(license_scan(spark, corpus_dir), "licenses") == {
        None: "MIT",
        1: "",
    }


def test_job_detects_licenses_in_sample_documents(spark, medium_data, sample):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    documents = sample("documents")
    expected = {
        row["doc_id"]: ",".join(
            license_by_notice[notice]
            for notice in license_by_notice
            if notice in row["text"]
        )
        for row in documents
    }
    assert collect_by_id(license_scan(spark, medium_data), "licenses") == expected
