"""Tokenize documents and split the token ids into pieces of bounded length."""

import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from recordnest.llm.words import iter_arrow_values, iter_text_chunks, encode_utf8

ID_BYTES = 4
# Per-worker token cache limits: maximum number of words and maximum word size in bytes.
CACHED_WORDS = 500_000
CACHED_WORD_BYTES = 48

LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"([{LATIN_LETTERS}]+)([!-&(-/:;?]*)")
PROBE_TEXT = "The  Übermäßig café's\tdoors, (closed)\nat 10:45... ΟΔΟΣ 東京 again!?"


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenCache(dict):
    """A lazily populated cache mapping words to their packed token ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letters = re.findall(f"[{LATIN_LETTERS}]", bytes(range(256)).decode("latin-1"))
        self.symbols = {ord(letter): self._symbols_of(letter) for letter in letters}

    def _symbols_of(self, letter: str) -> str:
        if self.tokenizer.normalizer is not None:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(
            symbols
            for symbols, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )

    def __missing__(self, word: bytes) -> bytes:
        """Encode an uncached word. Plain Latin words go directly to the BPE model, which is several times faster."""
        text = word.decode(errors="replace")
        plain_match = PLAIN_WORD.fullmatch(text)
        if plain_match is None:
            ids = _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif plain_match[2]:
            ids = self[plain_match[1].encode()] + self[plain_match[2].encode()]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self.model.tokenize(text.translate(self.symbols))
                ]
            )
        if len(self) >= CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            for _ in range(CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Encode a text word by word and concatenate the packed token ids."""
        return b"".join(
            [
                b"".join(map(self.__getitem__, chunk.split()))
                for chunk in iter_text_chunks(text)
            ]
        )


def load_encoder(definition: str) -> Callable[[bytes], bytes]:
    """Load a JSON tokenizer definition and return an encoder from UTF-8 text to little-endian 32-bit token ids.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently, so its
    results are cached per word. Other tokenizers encode the full text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_text(text: bytes) -> bytes:
        return _pack_ids(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    if (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and tokenizer.pre_tokenizer is not None
    ):
        word_cache = WordTokenCache(tokenizer)
        if word_cache.encode(PROBE_TEXT.encode()) == encode_full_text(
            PROBE_TEXT.encode()
        ):
            return word_cache.encode
    return encode_full_text


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int, keep_ids: bool
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of ``max_length`` (the last may be shorter).

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids_crc32`` and, if ``keep_ids`` is set, ``ids``
    as little-endian 32-bit integers. Null or blank text yields only ``end_id``. Special token strings in the text
    are encoded as those tokens. Duplicate rows and rows with a null ``doc_id`` each produce their own pieces.
    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    piece_bytes = max_length * ID_BYTES
    packed_end_id = _pack_ids([end_id])
    fields = {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encode" not in tokenizer_bc.value:
            tokenizer_bc.value["encode"] = load_encoder(
                tokenizer_bc.value["definition"]
            )
        encode = tokenizer_bc.value["encode"]
        for batch in batches:
            pieces = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), iter_arrow_values(batch["text"])
            ):
                ids = encode(text) + packed_end_id
                for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
                    piece = ids[start : start + piece_bytes]
                    token_span = start // ID_BYTES, len(piece) // ID_BYTES
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            *token_span,
                            zlib.crc32(piece),
                            piece if keep_ids else None,
                        )
                    )
            record_type = pa.struct(
                {"doc_id": pa.int64(), **fields, "ids": pa.binary()}
            )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, record_type))

    texts = docs.select(docs["doc_id"].cast("long"), encode_utf8("text").alias("text"))
    pieces = texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
    )
    return pieces if keep_ids else pieces.drop("ids")
