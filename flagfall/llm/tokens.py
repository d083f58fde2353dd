"""SentencePiece token counting with a compiled transducer, in one scan and without a shuffle.

Texts are split into short chunks that the transducer processes in parallel. Each chunk produces a
state map from every possible entry state to the resulting exit state and token count. A parallel
prefix scan composes the maps of each text.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flagfall.llm.arrays import lengths_to_offsets, row_indices, concat_ranges
from flagfall.llm.rows import column
from flagfall.llm.tasks import make_arrow_udf
from flagfall.llm.texts import Texts, iter_text_slices
from flagfall.llm.transducer import PADDING, START_STATE, Transducer, Vocabulary

CHUNK_CHARACTERS = 128

# A worker clears its cache of compiled transitions above this size, to bound memory usage.
MAX_TRANSITIONS = 1_500_000

_SLICE_BYTES = 2**21
_LOOKBACK_CHARACTERS = 16

# SentencePiece replaces spaces with this character and prepends one to every text.
_WORD_BOUNDARY_MARKER = "▁"

# Inputs that detect models that normalise, trim whitespace or lack byte fallback.
_PROBE_TEXTS = ("  Two  spaces,\ta tab \n", "ﬁne Ａ́ \U0010fffd", "<s>unbelievable</s>")


def tokenizer_path(name: str) -> str:
    """Return the path to `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of the whole text, excluding BOS and EOS.

    `model_path` is a local file on the driver. It must be a byte-pair encoding model with byte
    fallback and no normalisation; other models raise `ValueError`. Null and empty texts have zero
    tokens, strings such as `<s>` are ordinary text, and malformed UTF-8 counts as replacement
    characters. Rows are counted independently, so duplicates and null ids have no effect.
    """
    content = Path(model_path).read_bytes()
    expected_counts = [
        len(ids)
        for ids in SentencePieceProcessor(model_proto=content).encode([*_PROBE_TEXTS])
    ]
    if (
        count_tokens_per_text(
            compile_model(content), Texts.of(pa.array(_PROBE_TEXTS))
        ).tolist()
        != expected_counts
    ):
        raise ValueError(
            f"{model_path} is not a plain byte-pair encoding with byte fallback"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(content)

    def count_batch_tokens(values):
        transducer = compile_model(broadcast_model.value)
        for _, texts in iter_text_slices(values, _SLICE_BYTES):
            if transducer.n_transitions > MAX_TRANSITIONS:
                transducer.forget()
            yield pa.array(count_tokens_per_text(transducer, texts))

    count_tokens_udf = make_arrow_udf(docs.sparkSession, count_batch_tokens, "bigint")
    return docs.withColumn(
        "n_tokens", count_tokens_udf(F.make_valid_utf8(column(text_column)))
    )


@lru_cache(maxsize=1)
def compile_model(content: bytes) -> Transducer:
    """Compile a serialised model into a transducer, cached on each worker across tasks."""
    model = SentencePieceProcessor(model_proto=content)
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    ranks = {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_token_checks)
    }
    transducer = Transducer(Vocabulary(ranks))
    transducer.symbols[ord(" ")] = transducer.symbols[ord(_WORD_BOUNDARY_MARKER)]
    return transducer


def count_tokens_per_text(transducer: Transducer, texts: Texts) -> np.ndarray:
    """Return the number of tokens in each text."""
    chunks, chunks_per_text = _split_into_chunks(transducer, texts)
    chunk_offsets = lengths_to_offsets(chunks_per_text)
    n_remaining = (
        chunk_offsets[1:][row_indices(chunks_per_text)] - np.arange(len(chunks)) - 1
    )
    entries, exits, counts = _build_state_maps(transducer, chunks, n_remaining)

    # Pointer jumping: compose maps 1, 2, 4, ... chunks apart until all reach the end of their text.
    sentinel = len(entries)
    next_idx = np.append(
        np.where(exits < 0, sentinel, np.searchsorted(entries, exits)), sentinel
    )
    counts = np.append(counts, 0)
    while (next_idx < sentinel).any():
        counts = counts + counts[next_idx]
        next_idx = next_idx[next_idx]
    return np.where(
        chunks_per_text > 0,
        counts[
            np.searchsorted(entries, _encode_entry(chunk_offsets[:-1], START_STATE))
        ],
        0,
    )


def _split_into_chunks(
    transducer: Transducer, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, fixed-size chunks of symbols and the number of chunks per text.

    Each non-empty text starts a new chunk with the word boundary marker.
    """
    code_points = np.frombuffer(str(texts.data, "utf-8").encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(texts.to_arrow().view(pa.string())).to_numpy()
    chunks_per_text = np.where(lengths > 0, lengths // CHUNK_CHARACTERS + 1, 0)
    source_offsets = lengths_to_offsets(lengths)
    target_offsets = lengths_to_offsets(chunks_per_text) * CHUNK_CHARACTERS
    symbols = np.full(target_offsets[-1], PADDING, np.int32)
    symbols[target_offsets[:-1][lengths > 0]] = transducer.symbols[
        ord(_WORD_BOUNDARY_MARKER)
    ]
    for source, target, length in zip(
        source_offsets.tolist(), (target_offsets + 1).tolist(), lengths.tolist()
    ):
        symbols[target : target + length] = transducer.symbols[
            code_points[source : source + length]
        ]
    return symbols.reshape(-1, CHUNK_CHARACTERS), chunks_per_text


def _encode_entry(chunk_idx: np.ndarray, state: np.ndarray | int) -> np.ndarray:
    """Pack a chunk index and its entry state into one sortable integer."""
    return chunk_idx << 32 | state


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, n_remaining: np.ndarray
) -> np.ndarray:
    """Return the sorted entries, their successors in the next chunk (or -1), and token counts.

    The end of the previous chunk almost always determines the entry state, so that state is tried
    first. Each exit state is then added to the next chunk's map until none are missing. States
    never converge in periodic text, so missing ones are tried speculatively on more chunks each
    iteration.
    """
    chunk_idx = np.arange(len(chunks))
    entry_states = np.full(len(chunks), START_STATE)
    non_final_idx = np.flatnonzero(n_remaining)
    lookback = chunks[non_final_idx, -_LOOKBACK_CHARACTERS:]
    entry_states[non_final_idx + 1], _ = transducer.run(
        entry_states[non_final_idx], lookback
    )

    state_maps = np.empty((3, 0), np.int64)
    lookahead = 1
    while len(chunk_idx):
        exit_states, counts = transducer.run(entry_states, chunks[chunk_idx])
        exits = np.where(
            n_remaining[chunk_idx] > 0, _encode_entry(chunk_idx + 1, exit_states), -1
        )
        state_maps = np.hstack(
            [state_maps, [_encode_entry(chunk_idx, entry_states), exits, counts]]
        )
        state_maps = state_maps[:, np.argsort(state_maps[0])]
        chunk_idx, entry_states = _find_new_entries(exits[exits >= 0], state_maps[0])
        n_candidates = np.minimum(n_remaining[chunk_idx] + 1, lookahead)
        candidates = _encode_entry(
            concat_ranges(chunk_idx, n_candidates),
            np.repeat(entry_states, n_candidates),
        )
        chunk_idx, entry_states = _find_new_entries(candidates, state_maps[0])
        lookahead = min(2 * lookahead, len(chunks))
    return state_maps


def _find_new_entries(
    entries: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk indices and states of distinct entries not in the sorted array `known`."""
    is_new = known.take(np.searchsorted(known, entries), mode="clip") != entries
    return np.divmod(np.unique(entries[is_new]), 1 << 32)
