"""End-to-end tests for the corpus pipeline. The texts and email address defined here are synthetic."""

import subprocess
import sys
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, random_text
from tests.support import to_multiset
from tillhouse.llm.packing import default_tokenizer_path
from tillhouse.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN, NAMELESS, LEAK, LONG = (
    random_text(Random(seed), num_words)
    for seed, num_words in enumerate([50, 50, 20, 20_000])
)
ROWS = [
    (1, CLEAN, "en", "a", 1),
    (1, CLEAN, "en", "a", 1),
    (2, CLEAN.upper(), None, None, None),
    (3, f"{random_text(Random(9), 90)} {LEAK}", "en", "a", 1),
    (4, "write to a@b.invalid now", "en", None, None),
    (5, None, "en", "a", 1),
    (6, "", None, "a", 0),
    (7, "12 34", "en", "a", 5),
    (8, LONG, None, "a", 1),
    (None, NAMELESS, "en", "a", 1),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS, DOCUMENTS_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    documents(spark, [(1, LEAK)], "item_id bigint, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = documents(spark, ROWS, DOCUMENTS_SCHEMA)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(to_multiset(docs.select("doc_id")))
    expected = [
        [1, 1, 2, 3, 4, 8, None],
        [1, 3, 4, 8, None],
        [1, 4, 8, None],
        [1, 4, 8, None],
    ]
    assert ids_by_stage == [to_multiset(zip(ids)) for ids in expected]
    assert to_multiset(
        docs.filter("doc_id = 4").select("text", "n_chars")
    ) == to_multiset([("write to [EMAIL] now", 20)])


def test_sequences_decode_to_cleaned_texts(spark, folder):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts == {1: CLEAN, 4: "write to [EMAIL] now", 8: LONG, None: NAMELESS}


@pytest.mark.parametrize(("place", "kept"), list(enumerate([0, 1, 2, 2, 2])))
def test_each_stage_handles_empty_input_and_all_null_rows(spark, folder, place, kept):
    _, stage = corpus_pipeline.STAGES[place]
    assert (
        stage(
            spark, materialize(documents(spark, [], DOCUMENTS_SCHEMA)), folder
        ).collect()
        == []
    )
    assert (
        len(
            stage(
                spark, documents(spark, [[None] * 5] * 2, DOCUMENTS_SCHEMA), folder
            ).collect()
        )
        == kept
    )


def test_runs_without_package_installed_on_executors(data_root, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from corpus_pipeline import run
from tillhouse.llm import queries as q
from tillhouse.session import build_session
settings = {{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": "{tmp_path}"}}
for query in (run, q.language_model_scores, q.archived_pages, q.nearest_vectors, q.repeated_substrings):
    assert query(build_session("elsewhere", settings), "{data_root / 'sf0.001'}").collect()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
