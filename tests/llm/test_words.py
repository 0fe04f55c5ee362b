import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from setwright.llm import batches
from setwright.llm.words import WHITESPACE, WordCache, split_words

TEXTS = st.lists(st.text("ab é\n\t🙂", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_do_not_span_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], WHITESPACE)
    decoded = [words.spellings()[code].decode() for code in words.codes]
    assert [decoded[start:end] for start, end in pairwise(words.bounds)] == [
        text.split() for text in texts
    ]


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_translates_all_words_when_cache_overflows(text_batches):
    cache = WordCache(max_bytes=300)
    for texts in text_batches:
        words = split_words(pa.array(texts, pa.string()), WHITESPACE)
        translated = cache.translate(
            words, lambda uncached: [word.replace(b"a", b"") for word in uncached]
        )
        assert translated.to_pylist() == [
            re.sub(r"[a\s]", "", text).encode() for text in texts
        ]


def test_slices_are_bounded_and_complete():
    texts = [
        "x" * size for size in (0, 5, batches.SLICE_SIZE, 7, 3 * batches.SLICE_SIZE, 0)
    ]
    parts = [part.to_pylist() for part in batches.iter_slices(pa.array(texts))]
    assert [text for part in parts for text in part] == texts
    assert all(sum(map(len, part[1:])) <= batches.SLICE_SIZE for part in parts)


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024
    )


class HeapFragmenter:
    """Allocate 200 MB of small arrays and retain a few, fragmenting the heap so it cannot shrink automatically."""

    def __call__(self, texts):
        arrays = [np.ones(50_000, np.uint8) for _ in range(4000)]
        self.kept = arrays[::-100]
        return [[resident_megabytes()]]


def test_task_releases_working_memory(spark):
    mapper = batches._make_slice_mapper(
        spark.range(0), HeapFragmenter(), StructType.fromDDL("peak bigint")
    )
    (result,) = mapper([pa.array(["text"])])
    assert resident_megabytes() < result["peak"][0].as_py() - 150
