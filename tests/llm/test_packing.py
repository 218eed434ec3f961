import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from cupcast.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from cupcast.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    sequence_packing,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_text, decode_token_ids


def group_by_sequence(chunks, window: int) -> list[list]:
    """Group chunks by sequence, asserting that they are contiguous and fit in the window."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and end <= window
    return list(sequences.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_packer_selects_best_fit_bin(lengths):
    packer, free_space = BestFitPacker(16), []
    for length in lengths:
        bin_index, offset = packer.place(length)
        if all(space < length for space in free_space):
            free_space.append(16)
        assert (
            free_space[bin_index]
            == 16 - offset
            == min(space for space in free_space if space >= length)
        )
        free_space[bin_index] -= length


def test_edge_case_tokens_are_packed_exactly_once(
    documents, odd_rows, plain_ids, as_on_a_cluster
):
    chunks = pack_documents(
        documents(odd_rows), PACKING_TOKENIZER, EOS_TOKEN_ID, 100, 5
    ).collect()
    group_by_sequence(chunks, 100)
    expected = Counter(
        (row[0], start, len(ids), *ids[start : start + 100])
        for row, ids in zip(
            odd_rows, plain_ids(PACKING_TOKENIZER, [row[1] for row in odd_rows])
        )
        for start in range(0, len(ids), 100)
    )
    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, *decode_token_ids(c.ids)) for c in chunks
        )
        == expected
    )
    assert all(4 * chunk.length == len(chunk.ids) for chunk in chunks)


def test_packs_longest_chunks_first_and_pads_sequences(documents):
    lengths = {1: 3, 2: 7, 3: 6, 4: 14, 5: 8, 6: 9}
    docs = documents(
        [(doc_id, "a " * (length - 1)) for doc_id, length in lengths.items()]
    )
    chunks_df = pack_documents(docs, PACKING_TOKENIZER, EOS_TOKEN_ID, window=10)
    assert collect_sorted_rows(
        chunks_df, "sequence_id", "offset", "doc_id", "length"
    ) == [
        (0, 0, 4, 10),
        (1, 0, 6, 9),
        (2, 0, 5, 8),
        (3, 0, 2, 7),
        (3, 7, 1, 3),
        (4, 0, 3, 6),
        (4, 6, 4, 4),
    ]
    sequences = (
        assemble_sequences(chunks_df, 10, pad_id=258).orderBy("sequence_id").collect()
    )
    padded_ids, unpadded_ids, multi_doc_ids = (
        decode_token_ids(sequence.ids) for sequence in sequences[1:4]
    )
    assert padded_ids[-2:] == [EOS_TOKEN_ID, 258] and len(unpadded_ids) == 8
    assert (multi_doc_ids[6], multi_doc_ids[9], sequences[3].offsets) == (
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        [0, 7],
    )


def test_packing_is_independent_of_partitioning(documents, as_on_a_cluster):
    rng = random.Random(0)
    docs = documents([(n, generate_text(rng, rng.randint(0, 30))) for n in range(300)])
    first, second = (
        collect_sorted_rows(
            pack_documents(df, PACKING_TOKENIZER, EOS_TOKEN_ID, 64, pool_documents=50)
        )
        for df in (docs, docs.repartition(4, "text"))
    )
    assert first == second


def test_duplicate_rows_are_distributed_across_pools(documents):
    chunks_df = pack_documents(
        documents([(1, "a")] * 600), PACKING_TOKENIZER, EOS_TOKEN_ID, 4096, 100
    )
    assert max(map(len, group_by_sequence(chunks_df.collect(), 4096))) < 200


def test_hot_key_distribution_is_not_limited_by_arrow_batch_size(documents, settings):
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        chunks_df = pack_documents(
            documents([(None, "a")] * 600), PACKING_TOKENIZER, EOS_TOKEN_ID, 4096, 10
        )
        assert len(group_by_sequence(chunks_df.collect(), 4096)) > 50


def test_sample_corpus_packing_is_near_optimal(spark, small_dir):
    chunks = sequence_packing(spark, small_dir).collect()
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / SEQUENCE_LENGTH)
    assert len(group_by_sequence(chunks, SEQUENCE_LENGTH)) <= min_sequences + 1


def test_empty_input_returns_no_chunks(documents):
    assert pack_documents(
        documents([]), PACKING_TOKENIZER, EOS_TOKEN_ID, SEQUENCE_LENGTH
    ).isEmpty()
