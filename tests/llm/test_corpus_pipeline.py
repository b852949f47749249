"""End-to-end test that every corpus pipeline stage is applied and clean documents are retained."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import read_pandas, to_pandas
from tests.llm import brute_force


def test_pipeline_filters_and_redacts_injected_documents(spark, small_dir, tmp_path):
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    labelled = read_pandas(small_dir, "documents").merge(
        read_pandas(small_dir, "labels")
    )
    good_text = " ".join(labelled[labelled.quality == 1].text)
    words = [word for word in good_text.split()[::-1] if word.strip(".,").isalpha()]
    passages = [" ".join(words[start : start + 300]) for start in range(0, 900, 300)]
    # The email address is synthetic test data.
    injected = {
        "clean": passages[0],
        "near copy": f"{passages[0]} and a little more",
        "junk": passages[0].replace(" ", "$$$ "),
        "leak": f"{passages[1]} {tables['benchmark']['text'][0]}",
        "private": f"{passages[2]} ann@host.test",
        "null": None,
        "empty": "",
    }
    ids = {name: 10**12 + i for i, name in enumerate(injected)}
    rows = [{"doc_id": ids[name], "text": text} for name, text in injected.items()]
    injected_table = pa.Table.from_pylist(rows, tables["documents"].schema)
    tables["documents"] = pa.concat_tables([tables["documents"], injected_table])
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    result = to_pandas(corpus_pipeline.run(spark, str(tmp_path))).set_index("doc_id")
    assert [
        name for name in injected if injected[name] and ids[name] in result.index
    ] == ["clean", "private"]
    assert result.text[ids["private"]] == f"{passages[2]} <EMAIL>"
    texts = result.text.dropna()
    assert (
        result.round_trip.all()
        and (result.n_chars[texts.index] == texts.map(len)).all()
    )
    assert not any(map(brute_force.base_spans, texts))
    assert not brute_force.similar_pairs(texts.map(brute_force.shingles).to_dict())
    retention_rate = labelled.doc_id.isin(result.index).groupby(labelled.quality).mean()
    assert retention_rate[0] < 0.05 and retention_rate[1] > 0.85
