"""Tests that a reused worker does not retain memory from a finished job."""

import gc
import weakref

import pyarrow as pa

from nightledger.llm.bpe import ByteBpe


def test_used_vocabulary_and_cache_are_freed_without_cyclic_gc():
    vocabulary = ByteBpe({bytes([byte]): byte for byte in range(256)})
    assert vocabulary.encode(pa.array(["ab"])).to_pylist() == [[97, 98]]
    vocabulary_ref = weakref.ref(vocabulary)
    gc.disable()
    try:
        del vocabulary
        assert vocabulary_ref() is None
    finally:
        gc.enable()
