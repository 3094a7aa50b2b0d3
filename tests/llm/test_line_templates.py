"""Tests for detecting and removing recurring line templates. The log lines and user names are synthetic."""

from tests.comparison import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, documents, generate_text
from tillbook.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)

USERS = ["ann", "bob", "cyd", "dee", "eve"]


def test_numbers_and_rare_tokens_become_wildcards(spark, large_run):
    bodies = [generate_text(user, 30) for user in USERS]
    texts = [
        f"Session opened for {user} on port {i}\n{body}\n\n12:0{i}  cache miss\r\nSession closed by {user}"
        for i, (user, body) in enumerate(zip(USERS, bodies))
    ]
    docs = documents(spark, texts)
    templates = {row.template: row for row in find_recurring_templates(docs).collect()}
    opened = templates.pop("Session opened for <*> on port <*>")
    cache_miss = templates.pop("<*> cache miss")
    closed = templates.pop("Session closed by <*>")
    assert (
        not templates
        and opened.n_documents == cache_miss.n_documents == closed.n_documents == 5
    )
    assert [
        (row.text, row.removed_lines, row.template_ids)
        for row in collect_sorted_by_id(drop_template_lines(docs))
    ] == [
        (
            f"{body}\n",
            [0, 3, 4],
            [opened.template_id, cache_miss.template_id, closed.template_id],
        )
        for body in bodies
    ]


def test_detects_short_templates_but_ignores_prose_with_common_prefix(spark):
    texts = [
        f"Posted by {user}\nSession opened for {user} from {user}ton\nIt was {generate_text(user, 2)}"
        for user in USERS
    ]
    templates_df = find_recurring_templates(documents(spark, texts)).select(
        "template", "n_documents"
    )
    assert_same_rows(
        templates_df, [("Posted by <*>", 5), ("Session opened for <*> from <*>", 5)]
    )


def test_preserves_prose_numeric_lines_duplicate_docs_and_repeats_within_one_doc(spark):
    texts = [f"It was {generate_text(i, 6)}\n{i} 1{i} 2{i}" for i in range(9)]
    texts += [f"Seen in four documents\n{user}" for user in USERS[:4]]
    texts += ["Copied whole"] * 9 + ["Said again\n" * 9, None, "", " \n "]
    assert [
        row.text
        for row in collect_sorted_by_id(drop_template_lines(documents(spark, texts)))
    ] == texts


def test_same_leaf_templates_stay_distinct_and_tree_depth_controls_wildcards(spark):
    docs = documents(
        spark,
        [f"User {user} has logged in\nUser {user} was locked out" for user in USERS],
    )
    assert find_recurring_templates(docs).isEmpty()
    assert_same_rows(
        find_recurring_templates(docs, TemplateTree(leading_tokens=1)).select(
            "template"
        ),
        [("User <*> has logged in",), ("User <*> was locked out",)],
    )


def test_very_long_lines_and_texts_can_be_fully_removed(spark):
    texts = [
        f"{generate_text(1, 20_000)} {user}" + "\nHeartbeat 7 ok" * 20_000
        for user in USERS
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(drop_template_lines(documents(spark, texts)))
    ] == [""] * 5


def test_fields_become_wildcards_even_when_every_value_recurs(spark):
    names = generate_text(1, 8).split()
    docs = documents(
        spark,
        [
            f"Session opened for {user} on host {host}"
            for user in names
            for host in names
        ],
    )
    templates_df = find_recurring_templates(docs).select("template", "n_documents")
    assert_same_rows(templates_df, [("Session opened for <*> on host <*>", 64)])
