"""Integration tests for the pipeline on documents with injected defects. The insults are synthetic test data."""

from pathlib import Path

from pyspark.sql.functions import length

import corpus_pipeline
from mastline.llm.frames import stage
from mastline.llm.queries import read_table
from mastline.runtime import create_small_df
from tests.llm.corpus import collect_by_doc_id, documents, generate_text


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, sample_dir, tmp_path
):
    item = read_table(spark, sample_dir, "benchmark").first().text
    original = generate_text("original", 200)
    unique_line = generate_text("own", 40)
    words = original.split()
    injected_texts = {
        "original": original,
        "toxic": f"{generate_text('rude', 60)} you stupid worthless idiot and pathetic loser",
        "copy": original,
        "quoting": f"{unique_line}\n{original}",
        "wrapped anew": "\n".join(
            " ".join(words[start : start + 20]) for start in range(0, 200, 20)
        ),
        "leaking": f"{generate_text('before', 300)} {item} {generate_text('after', 300)}".replace(
            "\n", " "
        ),
    }
    ids = {name: 10**6 + index for index, name in enumerate(injected_texts)}
    injected_docs = create_small_df(
        spark,
        [(ids[name], text) for name, text in injected_texts.items()],
        "doc_id long, text string",
    )
    docs = read_table(spark, sample_dir, "documents").unionByName(
        injected_docs.withColumn("n_chars", length("text")), True
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(Path(sample_dir, name))

    result = {
        row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    retained_texts = {
        name: result[doc_id].text for name, doc_id in ids.items() if doc_id in result
    }
    assert retained_texts == {"original": original, "quoting": unique_line}
    assert len(result) > 0.7 * docs.count()
    assert all(
        row.n_chars == len(row.text) and len(row.packed_ids) == 4 * row.n_tokens
        for row in result.values()
    )


def test_drops_leak_after_line_dedup_removes_its_inner_lines(spark, tmp_path):
    lines = [generate_text(f"line {number}", 15) for number in range(4)]
    item = "\n".join(lines)
    clean_text = generate_text("clean", 80)
    data_dir = str(tmp_path)
    create_small_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    contaminated_texts = [
        f"{generate_text(('before', n), 40)} {item} {generate_text(('after', n), 40)}"
        for n in range(2)
    ]

    deduped = stage(
        corpus_pipeline.remove_repeated_lines(
            spark, documents(spark, [*contaminated_texts, clean_text]), data_dir
        )
    )
    assert [line in collect_by_doc_id(deduped, "text")[1] for line in lines] == [
        True,
        False,
        False,
        True,
    ]
    assert collect_by_doc_id(
        corpus_pipeline.remove_benchmark_leaks(spark, deduped, data_dir), "text"
    ) == [clean_text]
