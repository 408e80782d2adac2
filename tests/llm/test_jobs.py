import gzip
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from recordnest.cli import discover_commands, main
from recordnest.llm import jobs, queries
from recordnest.llm.sharding import assign_shards
from tests.llm.corpus import odd_documents, generate_text, records, make_text_df


def run_cli(*args: object) -> None:
    main(list(map(str, args)), [jobs, queries])


def stored(path: Path, **columns: list) -> Path:
    pq.write_table(pa.table(columns), path)
    return path


def test_every_command_is_documented():
    readme = Path(jobs.__file__).with_name("README.md").read_text("utf-8")
    assert len(commands := discover_commands([jobs, queries])) == 17
    assert [name for name in commands if f"`{name}`" not in readme] == []


def test_filter_corpus_removes_spam_regardless_of_url(spark, tmp_path):
    # Documents with even IDs are synthetic spam.
    texts = [
        generate_text(doc_id, 80) if doc_id % 2 else f"WIN{doc_id}!!! " * 80
        for doc_id in range(60)
    ]
    urls = ["http://a.example/news/1", "not a url", None] * 20
    documents_path = stored(
        tmp_path / "documents", doc_id=list(range(60)), text=texts, link=urls
    )
    labels_path = stored(
        tmp_path / "labels", doc_id=list(range(30)), quality=[0, 1] * 15
    )
    output_path = tmp_path / "good"
    run_cli(
        "filter_corpus",
        "--documents",
        documents_path,
        "--labels",
        labels_path,
        "--output",
        output_path,
        "--url-column",
        "link",
    )
    assert (
        pq.read_table(output_path).sort_by("doc_id").to_pylist()
        == pq.read_table(documents_path).to_pylist()[1::2]
    )


def test_deduplicate_corpus_removes_exact_and_near_duplicates(odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents"))
    run_cli(
        "deduplicate_corpus",
        "--documents",
        tmp_path / "documents",
        "--output",
        tmp_path / "distinct",
    )
    deduplicated = pq.read_table(tmp_path / "distinct")
    removed_ids = Counter(row[0] for row in odd_documents()) - Counter(
        deduplicated["doc_id"].to_pylist()
    )
    assert removed_ids == Counter([*range(40, 62), 66, 68, 70, None])
    assert deduplicated.column_names == odd_docs.columns


def test_mix_corpus_respects_source_weights(spark, tmp_path):
    texts = ["a a a", "a a a", "b b", "c c c c"]
    sources = ["a", "a", "b", "c"]
    documents_path = stored(
        tmp_path / "documents", doc_id=[1, 1, None, 3], text=texts, source=sources
    )
    weights_path = stored(tmp_path / "weights", source=["a", "b"], weight=[2, 1])
    run_cli(
        "mix_corpus",
        "--documents",
        documents_path,
        "--weights",
        weights_path,
        "--output",
        tmp_path / "mix",
        "--block-words",
        2,
    )
    spans = pq.read_table(tmp_path / "mix").to_pylist()
    assert Counter(word for span in spans for word in span["text"].split()) == {
        "a": 8,
        "b": 4,
    }
    assert {span["slot"] for span in spans} == set(range(6))


def test_shard_corpus_writes_full_rows_in_slot_order(odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents"))
    run_cli(
        "shard_corpus",
        "--documents",
        tmp_path / "documents",
        "--output",
        tmp_path / "shards",
        "--shards",
        3,
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_rows = [
        (file.parent.name, row)
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assignments = records(assign_shards(odd_docs, 3).orderBy("shard", "slot"))
    expected = [(f"shard={row['shard']}", row["doc_id"]) for row in assignments]
    assert [
        (partition_dir, row["doc_id"]) for partition_dir, row in written_rows
    ] == expected
    assert list(written_rows[0][1]) == odd_docs.drop("shard").columns


def test_pack_corpus_writes_sequences_with_document_boundaries(spark, tmp_path):
    make_text_df(spark, "a", None).write.parquet(str(tmp_path / "documents"))
    path_args = [
        "--documents",
        tmp_path / "documents",
        "--output",
        tmp_path / "sequences",
    ]
    run_cli(
        "pack_corpus",
        *path_args,
        "--tokenizer-file",
        queries.default_tokenizer_file(),
        "--end-id",
        7,
    )
    (sequence,) = pq.read_table(tmp_path / "sequences").to_pylist()
    assert struct.unpack("<3I", sequence["ids"])[1:] == (7, 7)
    assert (sequence["doc_ids"], sequence["offsets"]) == ([0, 1], [0, 2])


def test_archive_and_restore_crawl_round_trip(spark, tmp_path):
    record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\n\xff\n\r\n\r\n"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record * 3))
    run_cli(
        "archive_crawl",
        "--crawl",
        tmp_path / "crawl.warc.gz",
        "--output",
        tmp_path / "archive",
    )
    run_cli(
        "restore_crawl",
        "--archive",
        tmp_path / "archive",
        "--output",
        tmp_path / "restored",
    )
    assert (
        b"".join(
            gzip.decompress(file.read_bytes())
            for file in (tmp_path / "restored").glob("*.gz")
        )
        == record * 3
    )
