"""Test the prefiltered overlap join against a brute-force scan of every word position."""

import hashlib
import random
from collections import defaultdict

import pytest

from playtally.definitions import get_definition_sql
from playtally.llm import documents, queries
from playtally.llm.decontamination import (
    OverlapConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.comparing import assert_matches_sql
from tests.llm.texts import (
    with_conflicting_columns,
    make_df,
    reference_words,
    read_rows,
    random_words,
    write_corpus,
)
from tests.tables import collect_rows, sorted_rows


def brute_force_overlaps(input_dir: str) -> list[tuple]:
    ngram_index, rows = defaultdict(set), []
    for item_id, text in read_rows(input_dir, "benchmark"):
        words = reference_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in sorted(read_rows(input_dir, "documents")):
        words = reference_words(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    item_ids.update(ngram_index[ngram] - {None})
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    return rows


def test_query_matches_brute_force_on_corpus(spark, corpus_dir):
    actual = sorted_rows(queries.benchmark_contamination(spark, corpus_dir))
    assert actual == brute_force_overlaps(corpus_dir) and any(row[-1] for row in actual)


@pytest.mark.parametrize("sieve_cells", [1, documents.SIEVE_CELLS])
def test_handles_short_items_skewed_shingles_and_long_texts(
    at_scale, tmp_path, monkeypatch, sieve_cells
):
    monkeypatch.setattr(documents, "SIEVE_CELLS", sieve_cells)
    rng = random.Random(0)

    def random_letters(count: int) -> str:
        return " ".join(rng.choices("aAb", k=count))

    items = [random_letters(length) for length in (7, 12, 13, 14, 30)]
    items += ["Rare", "Éa, b", "x y z", None, "", "?!", "a " * 20, "ΟΔΟΣ k İ"]
    benchmark = [
        *enumerate(items, 5),
        (100, items[4]),
        (100, items[4]),
        (None, "no id here"),
    ]
    texts = [random_letters(rng.randint(0, 80)) for _ in range(60)] + [items[4]] * 20
    texts += [None, "", "x y", "x-y\nZ", "éa b", "Éa B", "no id here", "a " * 5000]
    texts += ["ΟΔΟΣ.K İ", "οδος k İ", "ΟΔΟΣ \N{KELVIN SIGN} İ"]
    texts += ["q " * count + "rare" for count in (0, 19, 20, 40_000)]
    input_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=benchmark)
    result_df = queries.benchmark_contamination(at_scale, input_dir)
    assert sorted_rows(result_df) == brute_force_overlaps(input_dir)
    assert_matches_sql(
        result_df, get_definition_sql("benchmark_contamination"), input_dir
    )


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    item = random_words(random.Random(1), 13)
    one_edit = [*item[:6], "other", *item[7:]]
    two_edits = [*one_edit[:2], "other", *one_edit[3:]]
    texts = [" ".join(["lead", *words]) for words in (item + item, one_edit, two_edits)]
    docs = with_conflicting_columns(make_df(spark, "documents", enumerate(texts)))
    benchmark = with_conflicting_columns(
        make_df(spark, "benchmark", [(7, " ".join(item))])
    )
    result_df = compute_benchmark_overlap(
        docs, benchmark, OverlapConfig(shingle_words=2, containment=0.8)
    )
    assert collect_rows(
        result_df.orderBy("doc_id"), "n_words", "passages", "item_ids"
    ) == [
        (27, [{"start": 1, "end": 27}], [7]),
        (14, [{"start": 1, "end": 14}], [7]),
        (14, [], []),
    ]


def test_drop_contaminated_filters_by_text_regardless_of_doc_id(spark):
    rows = [
        (doc_id, text) for doc_id in (1, 1, None) for text in ("a leak", "fine", None)
    ]
    docs = with_conflicting_columns(make_df(spark, "documents", rows))
    clean_df = drop_contaminated(docs, make_df(spark, "benchmark", [(0, "A leak!")]))
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df, "text") == [("fine",)] * 3 + [(None,)] * 3
