import itertools
import random
import re
from collections import defaultdict

from tableferry.llm.line_templates import LineTemplateDeduplicator
from tests.llm.corpus import (
    index_by_doc_id,
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset

NAMES = ["Ada", "Bo", "Cy", "Di", "Ed"]


def reference_clean(job, texts):
    def generate_templates(line):
        masked = [
            None if re.search("[0-9@]|://", token) else token
            for token in split_words(line)
        ]
        tokens = masked if any(masked) else split_words(line)
        tail_length = max(len(tokens) - 2, 0)
        quarters = [
            range(2 + tail_length * i // 4, 2 + tail_length * (i + 1) // 4)
            for i in range(4)
        ]
        for wildcard_quarters in (
            choice
            for size in range(3)
            for choice in itertools.combinations(range(4), size)
        ):
            wildcard_positions = {pos for i in wildcard_quarters for pos in quarters[i]}
            template = tuple(
                None if pos in wildcard_positions else token
                for pos, token in enumerate(tokens)
            )
            min_constants = (
                max(job.min_constants, job.similarity * len(tokens))
                if wildcard_quarters
                else 0
            )
            if tokens and len(template) - template.count(None) >= min_constants:
                yield wildcard_quarters, template

    texts_by_template = defaultdict(set)
    for text in filter(None, texts):
        for line in text.split("\n"):
            for template in generate_templates(line):
                texts_by_template[template].add(text)
    frequent_templates = {
        template
        for template, texts in texts_by_template.items()
        if len(texts) >= job.min_documents
    }
    return [
        text
        and "\n".join(
            line
            for line in text.split("\n")
            if frequent_templates.isdisjoint(generate_templates(line))
        )
        for text in texts
    ]


def test_removes_only_lines_matching_recurring_templates(spark):
    rng = random.Random(1)
    bodies = [generate_text(rng, 25).replace("\n", " ") for _ in NAMES]
    rows = [
        (
            doc_id,
            f"Page {doc_id} of 9\n{body}\n\nThis story was sent in by {name} today\nThanks to {name}\n{doc_id}",
            "aa",
            "one",
        )
        for doc_id, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    duplicate_rows = [
        (doc_id, "The only line of a text with many copies", "aa", "one")
        for doc_id in range(10, 20)
    ]
    repeated_line_rows = [(20, "again and again\n" * 9, "aa", "one")]
    actual = index_by_doc_id(
        LineTemplateDeduplicator().report(
            create_documents_df(spark, rows + duplicate_rows + repeated_line_rows)
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(5)] == [
        f"{body}\n\nThanks to {name}\n{doc_id}"
        for doc_id, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    assert actual[0]["templates"] == [
        "Page <*> of <*>",
        "This story was sent in by <*> <*>",
    ]
    assert all(
        actual[doc_id]["text"] == text and not actual[doc_id]["n_dropped"]
        for doc_id, text, _, _ in duplicate_rows + repeated_line_rows
    )


def test_matches_brute_force_with_edge_cases_and_preserves_other_columns(
    spark, either_join
):
    rng = random.Random(2)
    job = LineTemplateDeduplicator(min_documents=3, min_constants=3)

    def generate_line():
        return rng.choice([" ", "  ", "\t"]).join(
            rng.choices(["a", "b", "c", "7", "x@y"], k=rng.randint(0, 8))
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6)), "aa", "one")
        for doc_id in range(60)
    ] + edge_case_rows()
    texts = reference_clean(job, [row[1] for row in rows])
    assert 10 < sum(text != row[1] for text, row in zip(texts, rows))
    expected = [(row[0], text, *row[2:]) for row, text in zip(rows, texts)]
    assert to_multiset(job.drop_from(create_documents_df(spark, rows))) == to_multiset(
        create_documents_df(spark, expected)
    )


def test_keep_first_preserves_shared_line_in_lowest_id_document(spark):
    rows = [
        (doc_id, f"The line that all of them share\nOwn {name}", "aa", "one")
        for doc_id, name in zip([4, None, 2, 3, 9], NAMES)
    ]
    actual = index_by_doc_id(
        LineTemplateDeduplicator(keep_first=True).report(
            create_documents_df(spark, rows)
        )
    )
    assert {doc_id: row["n_dropped"] for doc_id, row in actual.items()} == {
        2: 0,
        3: 1,
        4: 1,
        9: 1,
        None: 1,
    }


def test_empty_table(spark):
    assert (
        LineTemplateDeduplicator(keep_first=True)
        .report(create_documents_df(spark, []))
        .collect()
        == []
    )
