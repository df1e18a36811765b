"""Tokenization of documents into chunks of token ids."""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricehouse.llm.buffers import slice_by_bytes
from pricehouse.llm.columns import text_or_empty

# Together these limit each worker's word cache to about 100 MB.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32
# Each distinct word is looked up once per batch, so larger batches need fewer lookups overall.
_ENCODE_BATCH_BYTES = 8 << 20
_CHUNK_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "doc_tokens", "start", "salt")]
    + [("ids", pa.binary())]
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` definition and the end-of-document token id.

    Set ``by_word`` only if the tokenizer lowercases, drops whitespace, splits punctuation from
    letters, and passes a-z words to its model unchanged. Texts are then encoded word by word with
    each word's ids cached, which gives the same ids several times faster.
    """

    definition: str
    id_type: str
    end_id: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Vocabulary:
        """Load a tokenizer file on the driver. Executors do not need a copy of it."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        fits_uint16 = max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
        return cls(tokenizer.to_str(), "H" if fits_uint16 else "I", end_id, by_word)


class _Encoder(dict):
    """Encodes UTF-8 texts to packed ids. The dict caches ids for the first words seen."""

    def __init__(self, definition: str, id_type: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = id_type
        self.model = self.tokenizer.model

    def whole(self, text: bytes) -> bytes:
        encoded = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array(self.id_type, encoded.ids).tobytes()

    def one_by_one(self, texts: pa.Array) -> list[bytes]:
        return [self.whole(text.as_py()) for text in texts.cast(pa.binary())]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.values.dictionary_encode()
        distinct_words = dict_array.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        ids = pa.array([self[word] for word in distinct_words], pa.binary()).take(
            dict_array.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        # Capitalized words and words with trailing punctuation reuse the base word's cache entry.
        stem = word.rstrip(b".,")
        if stem != word and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        if word[:1].isupper() and word[:2].isalpha():
            return self[word[:1].lower() + word[1:]]
        if word.isalpha() and word.islower():
            tokens = self.model.tokenize(word.decode())
            ids = array(self.id_type, [token.id for token in tokens]).tobytes()
        else:
            ids = self.whole(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def tokenize_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Tokenize each row and split its ids, including the end id, into chunks of ``max_tokens``.

    Returns doc_id, doc_tokens, start, the packed ``ids``, and a ``salt`` that distinguishes
    duplicate rows within a partition, regardless of row order.
    """
    id_type = vocabulary.id_type
    by_word = vocabulary.by_word
    end_token = array(id_type, [vocabulary.end_id]).tobytes()
    id_bytes = len(end_token)
    # Workers keep broadcast values between tasks, so an encoder cached in one is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        occurrences = Counter()
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"], id_type)
        encode = state["encoder"].by_word if by_word else state["encoder"].one_by_one
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
                chunks, (doc_ids, texts) = [], batch[row_slice].columns
                for doc_id, ids in zip(doc_ids.to_pylist(), encode(texts)):
                    ids += end_token
                    n_tokens = len(ids) // id_bytes
                    checksum = zlib.crc32(ids)
                    occurrences[doc_id, checksum] += 1
                    salt = occurrences[doc_id, checksum] << 32 | checksum
                    for start in range(0, n_tokens, max_tokens):
                        chunk = ids[start * id_bytes : (start + max_tokens) * id_bytes]
                        chunks.append((doc_id, n_tokens, start, salt, chunk))
                yield pa.RecordBatch.from_struct_array(pa.array(chunks, _CHUNK_TYPE))

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, doc_tokens long, start long, salt long, ids binary"
    return texts.mapInArrow(encode_and_chunk, schema)
