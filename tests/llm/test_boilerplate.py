from pyspark.sql.functions import concat, explode, lit, sequence

from orderlake.llm import queries
from orderlake.llm.boilerplate import remove_lines, find_boilerplate_lines
from tests.llm.support import (
    make_edge_case_documents,
    make_document,
    documents,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, values


def test_removes_lines_by_distinct_source_count_not_frequency(spark):
    docs_df = documents(
        spark,
        [
            make_document(
                1, "Cookies!\nOur motto\n\nOur motto\n  Cookies!\r", source="a"
            ),
            make_document(2, "Our motto\nPair\n", source="a"),
            make_document(3, "Pair\n\nCookies!\ncookies!", source="b"),
            make_document(4, "\nCookies!", source=None),
        ],
    )
    assert values(
        remove_lines(docs_df, find_boilerplate_lines(docs_df, 3)),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    ) == [
        (1, "Our motto\n\nOur motto", 5, 2),
        (2, "Our motto\nPair\n", 3, 0),
        (3, "Pair\n\ncookies!", 4, 1),
        (4, "", 2, 1),
    ]


def test_query_removes_notice_shared_by_four_sources_and_leaves_duplicates_intact(
    spark, tmp_path
):
    # The notices and pages are synthetic.
    article = "\n".join(generate_text(line, 9) for line in range(3))
    groups = [
        (
            [
                f"{generate_text(('four', site), 9)}\nAll rights reserved."
                for site in range(4)
            ],
            1,
        ),
        ([f"{generate_text(('three', site), 9)}\nRead on." for site in range(3)], 0),
        ([generate_text("exact copy", 9)] * 9, 0),
        (
            [
                f"{article}\n{generate_text(('near copy', site), 9)}"
                for site in range(9)
            ],
            0,
        ),
        ([f"{article}\nAll rights reserved."], 1),
        (["We use cookies."] * 10, 1),
    ]
    pages = [
        (text, f"s{site}", n_removed)
        for texts, n_removed in groups
        for site, text in enumerate(texts)
    ]
    rows = [
        make_document(doc_id, text, source=source)
        for doc_id, (text, source, _) in enumerate(pages)
    ]
    cleaned_df = queries.boilerplate_removal(spark, write_corpus(tmp_path, rows, {}))
    assert values(cleaned_df, "doc_id", "n_removed") == list(
        enumerate(n_removed for *_, n_removed in pages)
    )


def test_uses_exact_counts_near_threshold_and_approximate_counts_otherwise(spark):
    site_counts = [100, *range(990, 1010), 3000]
    lines_df = spark.createDataFrame(
        [(f"on {n_sites} sites", n_sites) for n_sites in site_counts],
        "text string, sites int",
    )
    docs_df = lines_df.select(
        "text", explode(sequence(lit(1), "sites")).alias("doc_id")
    )
    boilerplate_df = find_boilerplate_lines(
        docs_df.withColumn("source", concat("text", "doc_id")), 1000
    )
    assert values(boilerplate_df.where("is_exact"), "n_sites") == list(
        range(1000, 1010)
    )
    assert boilerplate_df.where("NOT is_exact").count() == 1


def test_removes_only_shared_lines_from_edge_case_documents(spark):
    long_document = make_document(
        9, "\n".join(f"line {index // 2}" for index in range(40_000))
    )
    docs_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            long_document,
            make_document(10, "line 7", source="other"),
        ],
    )
    input_df = add_conflicting_columns(docs_df, "n_lines", "n_removed")
    cleaned_df = remove_lines(input_df, find_boilerplate_lines(input_df, 2))
    assert values(cleaned_df.where("n_removed > 0"), "doc_id", "n_removed") == [
        (-8, 1),
        (1, 1),
        (1, 1),
        (9, 2),
        (10, 1),
    ]
    unchanged_filter = "doc_id IS NULL OR doc_id NOT IN (-8, 1, 9, 10)"
    assert to_multiset(
        cleaned_df.where(unchanged_filter).select(docs_df.columns)
    ) == to_multiset(docs_df.where(unchanged_filter))
    assert preserves_conflicting_columns(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        values(remove_lines(docs_df, find_boilerplate_lines(docs_df, 2)), "n_lines")
        == []
    )
