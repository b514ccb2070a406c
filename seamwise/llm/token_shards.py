"""Binary format of a token shard. All integers are little-endian.

    header       56 bytes, see `ShardHeader`
    ids          concatenated token ids of all documents, 2 or 4 bytes each
    boundaries   Elias-Fano: the start offset of each document, followed by the end offset of the last
    doc_ids      Elias-Fano: each doc_id minus the first doc_id

Trailing bytes are ignored. Documents with a null doc_id come first.
"""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seamwise.llm.elias_fano import EliasFano

MAGIC = b"SWTOKEN1"

_HEADER = struct.Struct("<8sIIQQQQq")
HEADER_BYTES = _HEADER.size


class ShardHeader(NamedTuple):
    """Shard metadata. `part` is the doc_id range partition; `start_in_part` is the shard's token offset within it."""

    id_bytes: int
    part: int
    start_in_part: int
    n_tokens: int
    n_documents: int
    n_without_id: int
    first_doc_id: int

    @classmethod
    def from_buffer(cls, buffer) -> "ShardHeader":
        magic, *fields = _HEADER.unpack_from(buffer)
        if magic != MAGIC:
            raise ValueError("not a token file")
        return cls(*fields)


def pack_shard(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    part: int,
    start_in_part: int,
) -> bytes:
    """Serialize documents as a shard. `doc_ids` must be sorted in ascending order."""
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    header = ShardHeader(
        ids.itemsize,
        part,
        start_in_part,
        len(ids),
        len(doc_ids),
        doc_ids.null_count,
        first_doc_id,
    )
    sequences = EliasFano.encode(offsets), EliasFano.encode(
        (non_null_ids - first_doc_id).view(np.uint64)
    )
    return b"".join(
        [
            _HEADER.pack(MAGIC, *header),
            ids.tobytes(),
            *(sequence.to_bytes() for sequence in sequences),
        ]
    )


class TokenShard:
    """Random-access reader for the documents in a shard, backed by bytes or `np.memmap(path, mode="r")`."""

    def __init__(self, buffer):
        self.header = ShardHeader.from_buffer(buffer)
        self.ids = np.frombuffer(
            buffer, f"<u{self.header.id_bytes}", self.header.n_tokens, HEADER_BYTES
        )
        self.boundaries = EliasFano.from_buffer(buffer, HEADER_BYTES + self.ids.nbytes)
        self._doc_ids = EliasFano.from_buffer(
            buffer, HEADER_BYTES + self.ids.nbytes + self.boundaries.nbytes
        )

    def __len__(self) -> int:
        return self.header.n_documents

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position `index` in the shard."""
        start, end = self.boundaries.take([index, index + 1])
        return self.ids[start:end]

    def offsets(self) -> np.ndarray:
        return self.boundaries.take(np.arange(len(self) + 1)).astype(np.int64)

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self._doc_ids.take(np.arange(self._doc_ids.count)).view(np.int64)
            + self.header.first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(self.header.n_without_id, pa.int64()), pa.array(non_null_ids)]
        )
