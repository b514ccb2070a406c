"""Elias-Fano encoding of non-decreasing integers, with random access.

Each of n values below u is split into two parts. The low log2(u/n) bits are stored verbatim. The high part is
unary-encoded: value i sets bit `high + i`. This takes fewer than 2 + ceil(log2(u/n)) bits per value. Value i is
decoded by selecting the i-th set bit, starting from a sampled position stored for every 256th set bit.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_STEP = 256

# Header fields: value count, low bits per value, and the lengths of the low and high arrays in 64-bit words.
_HEADER = struct.Struct("<IIII")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs ascending numbers")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        width = max(0, mean_gap.bit_length() - 1)
        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)[:, :width]
        positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(
            len(values)
        )
        high_bits = np.zeros(positions.max(initial=0) + 1, np.uint8)
        high_bits[positions] = 1
        return cls(
            len(values),
            width,
            _words(low_bits.ravel()),
            _words(high_bits),
            positions[::SAMPLE_STEP].astype("<u4"),
        )

    @classmethod
    def from_buffer(cls, buffer, offset: int = 0) -> "EliasFano":
        """Return a zero-copy view of a sequence serialized by `to_bytes`."""
        count, width, n_lows, n_highs = _HEADER.unpack_from(buffer, offset)
        words = np.frombuffer(buffer, "<u8", n_lows + n_highs, offset + _HEADER.size)
        samples = np.frombuffer(
            buffer,
            "<u4",
            -(-count // SAMPLE_STEP),
            offset + _HEADER.size + words.nbytes,
        )
        return cls(count, width, words[:n_lows], words[n_lows:], samples)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            self.count, self.low_width, len(self.lows), len(self.highs)
        )
        return b"".join(
            [header, self.lows.tobytes(), self.highs.tobytes(), self.samples.tobytes()]
        )

    @property
    def nbytes(self) -> int:
        return _HEADER.size + self.lows.nbytes + self.highs.nbytes + self.samples.nbytes

    def take(self, indices) -> np.ndarray:
        """Return the values at the given indices without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} numbers")
        high = (self._select(indices) - indices).astype(np.uint64)
        return high << np.uint64(self.low_width) | self._low_parts(indices)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank, scanning word by word from the preceding sample."""
        word_idx, bit_offset = np.divmod(
            self.samples[ranks // SAMPLE_STEP].astype(np.int64), 64
        )
        bits = (
            self.highs[word_idx]
            >> bit_offset.astype(np.uint64)
            << bit_offset.astype(np.uint64)
        )
        ones_to_skip = ranks % SAMPLE_STEP
        active = np.arange(len(ranks))
        while len(
            active := active[np.bitwise_count(bits[active]) <= ones_to_skip[active]]
        ):
            ones_to_skip[active] -= np.bitwise_count(bits[active])
            word_idx[active] += 1
            bits[active] = self.highs[word_idx[active]]
        position = np.zeros(len(ranks), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            mid = position + np.uint64(step)
            position = np.where(
                np.bitwise_count(bits & ((_ONE << mid) - _ONE)) <= ones_to_skip,
                mid,
                position,
            )
        return 64 * word_idx + position.astype(np.int64)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        word_idx, bit_offset = np.divmod(indices * self.low_width, 64)
        next_word = self.lows[np.minimum(word_idx + 1, len(self.lows) - 1)]
        bits = self.lows[word_idx] >> bit_offset.astype(
            np.uint64
        ) | next_word << _ONE << (63 - bit_offset).astype(np.uint64)
        return bits & np.uint64(2**self.low_width - 1)


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into zero-padded 64-bit words, returning at least one word."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8 if len(packed) else 8)).view("<u8")
