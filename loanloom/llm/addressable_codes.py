"""Token id file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is assigned a code by frequency, and each code is split into chunks, least significant
bits first. Level 0 stores the first chunk of every token, level 1 the second chunk of those that
have one, and so on. A level's continuation bitmap flags the tokens that have another chunk, and its
rank directory stores the number of set bits before every 512th bit. Locating a token in the next
level therefore takes two small reads, giving random access to any token or range of tokens without
decoding the preceding data.

A file consists of ``MAGIC``, a 4-byte header length, a JSON header, and the sections it indexes:

==============  ===========================================================================
``ids``         Token id for each code
``chunks<k>``   Chunks of level k, packed from the low bits of each byte
``more<k>``     Continuation bitmap for each level except the last
``ranks<k>``    Rank directory for that bitmap
``doc_ids``     Document ids; ``no_id`` is the null mask, one byte per id (1 means null)
``offsets``     Start offset of each document's tokens, followed by the final end offset
==============  ===========================================================================
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from loanloom.llm.batches import sizes_to_offsets
from loanloom.llm.tokenizing import ID_TYPE

MAGIC = b"DAC1"
CHUNK_BITS = (8, 4, 4, 8, 8)
RANK_STEP = 512

_RANK, _LONG = np.dtype("<u4"), np.dtype("<i8")


def check_chunk_bits(chunk_bits: Sequence[int]) -> None:
    if sum(chunk_bits) < 8 * ID_TYPE.itemsize or set(chunk_bits) - {1, 2, 4, 8}:
        raise ValueError("chunks have 1, 2, 4 or 8 bits, and at least 32 bits together")


def encode_file(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> bytes:
    """Serializes documents to a token file. ``offsets`` delimits each document's token ids."""
    counts = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")
    codes = np.argsort(ids_by_frequency).astype(np.uint32)[token_ids]
    sections = {
        "ids": ids_by_frequency[: np.count_nonzero(counts)].astype(ID_TYPE),
        "doc_ids": doc_ids.fill_null(0).to_numpy().astype(_LONG),
        "no_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
        "offsets": offsets.astype(_LONG),
    }
    for level, bits in enumerate(chunk_bits):
        sections[f"chunks{level}"] = _pack_chunks(
            codes.astype(np.uint8) & ((1 << bits) - 1), bits
        )
        codes >>= bits
        has_more = codes > 0
        if not has_more.any():
            break
        bitmap = sections[f"more{level}"] = np.packbits(has_more, bitorder="little")
        prefix_popcounts = sizes_to_offsets(np.bitwise_count(bitmap))
        sections[f"ranks{level}"] = prefix_popcounts[:: RANK_STEP // 8].astype(_RANK)
        codes = codes.compress(has_more)

    section_offsets = sizes_to_offsets(
        [section.nbytes for section in sections.values()]
    ).tolist()
    header = {
        "n_documents": len(doc_ids),
        "n_tokens": len(token_ids),
        "chunk_bits": list(chunk_bits[: level + 1]),
        "sections": dict(zip(sections, section_offsets)),
    }
    header_bytes = json.dumps(header).encode()
    return b"".join(
        [
            MAGIC,
            len(header_bytes).to_bytes(4, "little"),
            header_bytes,
            *sections.values(),
        ]
    )


class TokenFile:
    """Random-access reader that fetches only the required byte ranges, so it suits object stores."""

    def __init__(self, file: pa.NativeFile):
        preamble = file.read_at(len(MAGIC) + 4, 0)
        if not preamble.startswith(MAGIC):
            raise ValueError("this is not a token file")
        header_length = int.from_bytes(preamble[len(MAGIC) :], "little")
        header = json.loads(file.read_at(header_length, len(preamble)))
        self.n_documents = header["n_documents"]
        self.n_tokens = header["n_tokens"]
        self._chunk_bits = header["chunk_bits"]
        self._sections = header["sections"]
        self._file = file
        self._body = len(preamble) + header_length

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Returns the document ids and their token offsets, including the final end offset."""
        null_mask = self._read("no_id", 0, self.n_documents).astype(bool)
        doc_ids = pa.array(
            self._read("doc_ids", 0, self.n_documents, _LONG), mask=null_mask
        )
        return doc_ids, self._read("offsets", 0, self.n_documents + 1, _LONG)

    def tokens(self, start: int, count: int = 1) -> np.ndarray:
        """Returns ``count`` token ids beginning at ``start``. ``count`` must be at least 1."""
        if not 0 <= start < start + count <= self.n_tokens:
            raise IndexError(f"no {count} tokens at {start} among {self.n_tokens}")
        codes = self._numbers(0, start, count)
        min_code = int(codes.min())
        return self._read("ids", min_code, int(codes.max()) + 1, ID_TYPE)[
            codes - min_code
        ]

    def _numbers(self, level: int, start: int, count: int) -> np.ndarray:
        """Decodes ``count`` entries by combining their chunks from this and all later levels."""
        bits = self._chunk_bits[level]
        codes = self._fields(f"chunks{level}", bits, start, count).astype(np.uint32)
        if level + 1 < len(self._chunk_bits):
            continued_idx = np.flatnonzero(
                self._fields(f"more{level}", 1, start, count).view(bool)
            )
            if len(continued_idx):
                high_bits = self._numbers(
                    level + 1, self._rank(level, start), len(continued_idx)
                )
                codes[continued_idx] |= high_bits << bits
        return codes

    def _rank(self, level: int, position: int) -> int:
        """Counts the entries before ``position`` that continue to the next level."""
        block, remainder = divmod(position, RANK_STEP)
        block_rank = int(self._read(f"ranks{level}", block, block + 1, _RANK)[0])
        return block_rank + int(
            self._fields(f"more{level}", 1, position - remainder, remainder).sum()
        )

    def _fields(self, section: str, bits: int, start: int, count: int) -> np.ndarray:
        first_byte, n_skipped = divmod(start, 8 // bits)
        packed = self._read(section, first_byte, ((start + count) * bits + 7) // 8)
        fields = [(packed >> shift) & ((1 << bits) - 1) for shift in range(0, 8, bits)]
        return np.stack(fields, axis=1).ravel()[n_skipped : n_skipped + count]

    def _read(
        self, section: str, start: int, stop: int, dtype=np.dtype(np.uint8)
    ) -> np.ndarray:
        offset = self._body + self._sections[section] + start * dtype.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * dtype.itemsize, offset), dtype
        )


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    packed = chunks[::chunks_per_byte].copy()
    for slot in range(1, chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << (slot * bits)
    return packed
