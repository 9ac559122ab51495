"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

Pieces never cross word boundaries, so each distinct word in a batch is encoded once. The symbols of
all words are stored in one flat array. Each round finds the best-ranked, leftmost pair in every word
with a segmented minimum, merges those pairs at once, and compacts the array. A word is finished when
it has no mergeable pairs. The resulting token ids match those of the ``sentencepiece`` package.

The column functions are row-wise and need no shuffle. Row ids, duplicate rows and other columns
therefore have no effect, and empty input produces empty output.
"""

import heapq
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from cheatsift.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    texts_to_bytes,
    texts_from_bytes,
)
from cheatsift.llm.batches import streaming_udf, to_struct_array
from cheatsift.llm.corpus import text_or_empty

# Each round merges only one pair per word, so longer words use an equivalent heap-based merge.
MAX_ROUND_SYMBOLS = 1024

# Larger batches benefit more from word deduplication.
_BATCH_BYTES = 4 * 2**20
_SPACE_MARK = "▁"
# Sentinels for the end of a word and for a symbol that was merged into its neighbour.
_END, _MERGED = -1, -2
_NO_RANK = 2**30
_BROKEN_BYTE = re.compile("[\udc80-\udcff]")
# Detects unsupported models: those that normalise text, trim spaces or lack byte fallback.
_PROBE = "  The ﬁrst\tUnbelievable  Ａ 12.5 é \U0001f9a9\n"


class SentencePieceModel:
    """Lookup tables for a BPE model with byte fallback and no input normalisation."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in range(len(model))
        ]
        self.n_ids = len(pieces)
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        self.unknown_id = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.is_control = np.array(model.is_control(list(range(self.n_ids))))
        self.opens_word = np.array([piece.startswith(" ") for piece in pieces])

        special = {i: b"" for i in np.flatnonzero(self.is_control)}
        special |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        special[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self.surfaces = pa.array(
            [special.get(i, piece.encode()) for i, piece in enumerate(pieces)]
        )

        vocab = {piece: i for i, piece in enumerate(pieces) if i not in special}
        char_pieces = sorted(
            (ord(piece), i) for piece, i in vocab.items() if len(piece) == 1
        )
        self.code_points, self.letter_ids = np.array(
            [*char_pieces, (2**31, _END)]
        ).T.copy()
        pairs = sorted(
            (vocab[piece[:split]] << 32 | vocab[piece[split:]], i)
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        # The last entry is a sentinel for pairs that do not merge into a vocabulary piece.
        self.pair_keys, self.pair_ids = np.array([*pairs, (2**62, _END)]).T.copy()
        costs = [-model.get_score(i) for _, i in pairs]
        self.pair_ranks = np.append(np.unique(costs, return_inverse=True)[1], _NO_RANK)

        if self.encode(pa.array([_PROBE]))[0].as_py() != model.encode(_PROBE):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation."
            )

    def encode(
        self, texts: pa.Array, begin: bool = False, end: bool = False
    ) -> pa.Array:
        """Encode each text as token ids, optionally adding BOS and EOS ids."""
        words, word_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        symbols = self._merge(self._symbols(dict_encoded.dictionary))

        word_ends = np.flatnonzero(symbols == _END)
        word_indices = dict_encoded.indices.to_numpy()
        n_ids = (np.diff(word_ends, prepend=-1) - 1)[word_indices]
        ids = symbols.astype(np.int32)[
            concat_ranges(word_ends[word_indices] - n_ids, n_ids)
        ]
        offsets = lengths_to_offsets(n_ids)[word_offsets]
        if begin:
            ids = np.insert(ids, offsets[:-1], self.begin_id)
            offsets += np.arange(len(offsets))
        if end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets += np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.unknown_id)
        # Bytes separated by a control id must not combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(self.is_control[ids]))
        runs = pc.binary_join(
            to_list_array(self.surfaces.take(ids), boundaries), b""
        ).to_pylist()
        runs = pa.array(map(_decode_utf8, runs), pa.string())
        texts = pc.binary_join(
            to_list_array(runs, np.searchsorted(boundaries, offsets)), ""
        )

        non_control = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_non_control = non_control[np.searchsorted(non_control, offsets[:-1])]
        has_leading_space = np.append(self.opens_word[ids], False)[first_non_control]
        return pc.if_else(
            has_leading_space, pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Map characters to ids with byte fallback, appending ``_END`` to each word."""
        data, offsets = texts_to_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        lookup_indices = np.searchsorted(self.code_points, code_points)
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte) - 1
        in_vocab = (self.code_points[lookup_indices] == code_points)[char_indices]
        char_ids = np.where(
            is_lead_byte, self.letter_ids[lookup_indices][char_indices], _MERGED
        )
        symbols = np.insert(
            np.where(in_vocab, char_ids, self.byte_ids[data]), offsets[1:], _END
        )
        return symbols[symbols != _MERGED]

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the lookup tables, or the sentinel index if absent."""
        keys = left << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, indices, len(self.pair_keys) - 1
        )

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all words until no mergeable pairs remain."""
        lengths = np.diff(np.flatnonzero(symbols == _END), prepend=-1)
        too_long = lengths > MAX_ROUND_SYMBOLS
        use_heap = np.repeat(too_long, lengths)
        result = np.full(len(symbols), _MERGED)
        if too_long.any():
            result[use_heap] = self._merge_by_heap(symbols[use_heap].tolist())

        positions = np.flatnonzero(~use_heap)
        symbols = symbols[~use_heap]
        lengths = lengths[~too_long]
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        while len(lengths):
            sort_keys = self.pair_ranks[pairs] << 32 | np.arange(len(pairs))
            best_keys = np.minimum.reduceat(sort_keys, lengths_to_offsets(lengths)[:-1])
            can_merge = best_keys >> 32 != _NO_RANK
            is_active = np.repeat(can_merge, lengths)
            result[positions[~is_active]] = symbols[~is_active]

            merge_pos = best_keys[can_merge] & 0xFFFFFFFF
            symbols[merge_pos] = self.pair_ids[pairs[merge_pos]]
            pairs[merge_pos] = self._find_pairs(
                symbols[merge_pos], symbols[merge_pos + 2]
            )
            pairs[merge_pos - 1] = self._find_pairs(
                symbols[merge_pos - 1], symbols[merge_pos]
            )
            is_active[merge_pos + 1] = False
            positions = positions[is_active]
            symbols = symbols[is_active]
            pairs = pairs[is_active]
            lengths = lengths[can_merge] - 1
        return result[result != _MERGED]

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges one at a time using a heap, marking vacated slots with ``_MERGED``."""
        merges = zip(self.pair_ranks.tolist(), self.pair_ids.tolist())
        lookup_merge = dict(zip(self.pair_keys.tolist(), merges)).get
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = [*range(1, len(symbols)), 0]
        heap: list[int] = []

        def get_merge(pos: int) -> tuple[int, int]:
            return lookup_merge(
                symbols[pos] << 32 | symbols[next_pos[pos]], (_NO_RANK, _END)
            )

        def push_candidate(pos: int) -> None:
            if (rank := get_merge(pos)[0]) != _NO_RANK:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            queued_rank, pos = divmod(heapq.heappop(heap), 2**32)
            rank, merged_id = get_merge(pos)
            if rank == queued_rank:
                symbols[pos], symbols[next_pos[pos]] = merged_id, _MERGED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols


def encode(
    text: Column | str, model: SentencePieceModel, begin: bool = False, end: bool = True
) -> Column:
    """Encode text without truncation. Null or empty text yields only the requested BOS/EOS ids."""
    encode_batch = partial(model.encode, begin=begin, end=end)
    return streaming_udf(encode_batch, "array<int>", _BATCH_BYTES)(text_or_empty(text))


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an array of token ids, returning an empty string for null.

    Control ids produce no output, out-of-vocabulary ids are treated as the unknown id, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    return streaming_udf(model.decode, "string", _BATCH_BYTES)(ids)


def round_trip(text: Column | str, model: SentencePieceModel) -> Column:
    """Encode then decode text, returning a struct of the token ``ids`` and ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, end=True)
        return to_struct_array(ids=ids, decoded=model.decode(ids))

    return_type = "struct<ids: array<int>, decoded: string>"
    return streaming_udf(encode_and_decode, return_type, _BATCH_BYTES)(
        text_or_empty(text)
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix non-empty texts with a space. Return words with leading spaces, and per-text offsets."""
    data, offsets = texts_to_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts_from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _BROKEN_BYTE.sub("�", raw.decode(errors="surrogateescape"))
