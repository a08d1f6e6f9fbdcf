"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002), with a Nystroem feature map.

Two words are similar if they share characters in the same order. Each character skipped by a
shared subsequence multiplies its weight by ``decay``, so an inserted or missing character
lowers the similarity without reducing it to zero.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.ragged import Ragged
from playtally.llm.words import mix_hashes, iter_text_slices

# Batch size in bytes for expanding words into subsequences. Each word counts as at least 8 bytes.
RUN_BYTES = 2**15

# Sort key layout, from high bits to low: word index, subsequence hash, gap count.
CODE_BITS, GAP_BITS = 44, 4


class Subsequences(NamedTuple):
    """Sparse features for each word: subsequence hash ``codes`` and L2-normalized ``weights``."""

    codes: Ragged
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given ``lengths`` that skip at most ``max_gaps`` characters.

    Each word is wrapped in boundary markers so that prefixes and suffixes also act as features.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.7

    def expand(self, words: pa.StringArray) -> Subsequences:
        """Return features whose inner products equal the kernel. Supports up to 65,536 words."""
        marked_text = "".join(
            f"\t{word}\n" for word in words.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(marked_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        chars = Ragged.of_sizes(code_points, pc.utf8_length(words).to_numpy() + 2)
        remaining_chars = np.repeat(chars.offsets[1:], chars.sizes) - np.arange(
            len(code_points)
        )
        word_bits = chars.owners.astype(np.uint64) << np.uint64(CODE_BITS + GAP_BITS)
        # Hash each character with its position in the subsequence, then XOR the hashes together.
        padded = np.pad(code_points, (0, max(self.lengths) + self.max_gaps))
        hash_mask = np.uint64((2**CODE_BITS - 1) << GAP_BITS)
        hashes = [
            mix_hashes(padded + np.uint64(pos << 32)) & hash_mask
            for pos in range(max(self.lengths))
        ]

        keys = []
        for length in self.lengths:
            for offsets in combinations(range(1, length + self.max_gaps), length - 1):
                key = (
                    word_bits
                    | hashes[0][: len(code_points)]
                    | np.uint64(offsets[-1] + 1 - length)
                )
                for position, offset in enumerate(offsets, 1):
                    key ^= hashes[position][offset : offset + len(code_points)]
                keys.append(key[remaining_chars > offsets[-1]])
        return self._merged(np.sort(np.concatenate(keys)), len(words))

    def _merged(self, keys: np.ndarray, num_words: int) -> Subsequences:
        """Sum the weights of repeated subsequences within each word, then L2-normalize."""
        decays = self.decay ** np.arange(2**GAP_BITS)
        weights = decays[(keys & np.uint64(2**GAP_BITS - 1)).view(np.int64)]
        keys = (keys >> np.uint64(GAP_BITS)).view(np.int64)
        is_first = np.diff(keys, prepend=-1) != 0
        weights = np.bincount(np.cumsum(is_first) - 1, weights)
        keys = keys[is_first]
        offsets = np.searchsorted(keys, np.arange(num_words + 1) << CODE_BITS)
        codes = Ragged(keys & (2**CODE_BITS - 1), offsets)
        norms = np.sqrt(codes.holding(weights * weights).reduce(np.add))
        return Subsequences(codes, weights / np.repeat(norms, codes.sizes))


class KernelSum(NamedTuple):
    """A weighted sum of landmark kernels, precomputed as one weight per subsequence."""

    kernel: SubsequenceKernel
    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, words: pa.StringArray) -> np.ndarray:
        sums = [np.empty(0)]
        for batch in iter_text_slices(words, RUN_BYTES, least=8):
            matched = _restrict_to_codes(self.kernel.expand(batch), self.codes)
            terms = matched.codes.holding(
                matched.weights * self.weights[matched.codes.values]
            )
            sums.append(terms.reduce(np.add))
        return np.concatenate(sums) + self.bias


class NystroemMap:
    """Maps words to vectors whose inner products approximate the kernel (exact at landmarks)."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: pa.StringArray):
        features = kernel.expand(landmarks)
        self.kernel = kernel
        self.codes, rows = np.unique(features.codes.values, return_inverse=True)
        self.profiles = np.zeros((len(self.codes), len(landmarks)), np.float32)
        self.profiles[rows, features.codes.owners] = features.weights
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(landmarks))
        self.whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def similarities(self, words: pa.StringArray) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        rows = []
        for batch in iter_text_slices(words, RUN_BYTES, least=8):
            indices, weights = _restrict_to_codes(self.kernel.expand(batch), self.codes)
            rows += [
                values @ self.profiles[idx]
                for idx, values in zip(indices, indices.holding(weights))
            ]
        return np.array(rows).reshape(len(words), self.profiles.shape[1])

    def __call__(self, words: pa.StringArray) -> np.ndarray:
        return self.similarities(words) @ self.whitening

    def folded(self, weights: np.ndarray, bias: float) -> KernelSum:
        """Return a scorer for ``self(words) @ weights + bias`` that has no per-landmark cost."""
        landmark_weights = (self.whitening @ weights).astype(np.float32)
        return KernelSum(
            self.kernel, self.codes, self.profiles @ landmark_weights, bias
        )


def _restrict_to_codes(features: Subsequences, codes: np.ndarray) -> Subsequences:
    """Keep only the subsequences in ``codes``, replacing each with its index in that array."""
    indices = (
        pc.index_in(features.codes.values, pa.array(codes)).fill_null(-1).to_numpy()
    )
    is_known = indices >= 0
    return Subsequences(
        features.codes.holding(indices).where(is_known), features.weights[is_known]
    )
