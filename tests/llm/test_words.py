import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cupcast.llm.words import Words, slice_batches

TEXTS = st.lists(st.none() | st.text("aB9 ,_\n\0éÄİ́—«日𝒜", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_runs_of_letters_digits_and_marks(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    lowered = [text or "" for text in pc.utf8_lower(column).to_pylist()]
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text) for text in lowered]

    words = Words.of(column)
    spans = map(slice, words.starts, words.starts + words.lengths)
    tokens = [bytes(words.content[span]).decode() for span in spans]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_slice_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaa", None, "bb", "c" * 9, "d"]})
    slices = [chunk["text"].to_pylist() for chunk in slice_batches([batch], size=5)]
    assert slices == [["aaa", None, "bb"], ["c" * 9], ["d"]]
