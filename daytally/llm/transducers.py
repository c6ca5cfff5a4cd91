"""A byte-level BPE tokenizer implemented as a cascade of two deterministic transducers.

`PreTokenizer` reads characters and marks where the tokenizer's regex splits a text into pre-tokens. `BpeTransducer`
reads a pre-token's bytes and emits the number of tokens finalized by each byte.
"""

from collections.abc import Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from daytally.llm.arrays import to_byte_buffer, from_byte_buffer

# The letters in the contractions 's 't 'm 'd 're 've 'll have dedicated symbols. BLANK is U+0020, SPACE is any other
# whitespace, and END marks the end of a text.
Symbol = IntEnum(
    "Symbol", "LETTER STMD RV E L NUMBER OTHER QUOTE BLANK SPACE END", start=0
)
State = IntEnum(
    "State", "START LETTERS NUMBERS OTHERS BLANK SPACE QUOTE QUOTE_RV QUOTE_L", start=0
)

_CHAR_TO_SYMBOL = {
    "stmd": Symbol.STMD,
    "rv": Symbol.RV,
    "e": Symbol.E,
    "l": Symbol.L,
    "'": Symbol.QUOTE,
    " ": Symbol.BLANK,
}
_SYMBOL_TO_RUN_STATE = {
    **dict.fromkeys(
        [Symbol.LETTER, Symbol.STMD, Symbol.RV, Symbol.E, Symbol.L], State.LETTERS
    ),
    Symbol.NUMBER: State.NUMBERS,
    Symbol.OTHER: State.OTHERS,
    Symbol.QUOTE: State.OTHERS,
    Symbol.BLANK: State.BLANK,
    Symbol.SPACE: State.SPACE,
    Symbol.END: State.START,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, Symbol.STMD): State.START,
    (State.QUOTE, Symbol.RV): State.QUOTE_RV,
    (State.QUOTE, Symbol.L): State.QUOTE_L,
    (State.QUOTE_RV, Symbol.E): State.START,
    (State.QUOTE_L, Symbol.L): State.START,
}
_CUT_HERE, _CUT_ONE_BACK = 1, 2
_UNCLASSIFIED = 255
_CHUNK_CHARACTERS = 256
_MOST_TRANSITIONS = 500_000


def _transition(state: State, symbol: Symbol) -> tuple[State, int]:
    """Return the next state and flags for whether a pre-token starts at this character, the previous one, or both."""
    run_state = _SYMBOL_TO_RUN_STATE[symbol]
    entry_state = State.QUOTE if symbol == Symbol.QUOTE else run_state
    if (state, symbol) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, symbol], 0
    if state == State.QUOTE:
        return _transition(State.OTHERS, symbol)
    if state in (State.QUOTE_RV, State.QUOTE_L):
        next_state, split_flags = _transition(State.LETTERS, symbol)
        return next_state, split_flags | _CUT_ONE_BACK
    if state in (State.BLANK, State.SPACE) and symbol != Symbol.END:
        if run_state in (State.BLANK, State.SPACE):
            return run_state, 0
        # Split off the last whitespace character. U+0020 prefixes the next pre-token; any other becomes its own.
        return (
            (run_state, _CUT_ONE_BACK)
            if state == State.BLANK
            else (entry_state, _CUT_ONE_BACK | _CUT_HERE)
        )
    return (state, 0) if state == run_state != State.START else (entry_state, _CUT_HERE)


_NEXT, _CUTS = np.array(
    [_transition(state, symbol) for symbol in Symbol for state in State], np.uint8
).T.copy()


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose the chunks' state maps with an inclusive prefix scan, in a logarithmic number of parallel steps."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


class PreTokenizer:
    """Splits texts with a data-parallel finite-state machine (Mytkowicz, Musuvathi and Schulte, ASPLOS 2014).

    All input chunks are run in parallel from every possible state. A prefix scan over the resulting state maps gives
    each chunk's actual start state, from which a second pass emits the split points.
    """

    def __init__(self) -> None:
        self._pattern = ByteLevel(add_prefix_space=False)
        self._symbols = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        for characters, symbol in _CHAR_TO_SYMBOL.items():
            self._symbols[list(characters.encode())] = symbol

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and the offsets that delimit each text in it."""
        data, offsets = to_byte_buffer(texts)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = np.searchsorted(char_starts, offsets[1:])
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        split_flags = self._run(
            np.insert(self._classify(code_points), text_ends, Symbol.END)
        )
        is_split = (
            split_flags & _CUT_HERE | np.roll(split_flags & _CUT_ONE_BACK, -1)
        ) > 0
        split_offsets = np.append(
            char_starts[np.delete(is_split, text_ends + np.arange(len(text_ends)))],
            len(data),
        )
        return from_byte_buffer(data, split_offsets), np.searchsorted(
            split_offsets, offsets
        )

    @staticmethod
    def _run(symbols: np.ndarray) -> np.ndarray:
        padded = np.pad(
            symbols, (0, -len(symbols) % _CHUNK_CHARACTERS), constant_values=Symbol.END
        )
        steps = np.ascontiguousarray(padded.reshape(-1, _CHUNK_CHARACTERS).T) * len(
            State
        )
        state_maps = np.arange(len(State), dtype=np.uint8)[:, None]
        for step in steps:
            state_maps = _NEXT.take(step + state_maps)
        states = np.insert(
            compose_prefixes(state_maps.T)[:-1, State.START], 0, State.START
        )
        split_flags = np.empty_like(steps)
        for i, step in enumerate(steps):
            split_flags[i], states = _CUTS.take(step + states), _NEXT.take(
                step + states
            )
        return split_flags.T.ravel()[: len(symbols)]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to symbols.

        Unseen characters are classified with the tokenizer's own regex, whose Unicode tables may differ from Python's.
        """
        probes = {
            "a": Symbol.LETTER,
            "0": Symbol.NUMBER,
            "!": Symbol.OTHER,
            "\n": Symbol.SPACE,
        }
        for code_point in np.unique(
            code_points[self._symbols.take(code_points) == _UNCLASSIFIED]
        ):
            for probe, symbol in probes.items():
                if len(self._pattern.pre_tokenize_str(probe + chr(code_point))) == 1:
                    self._symbols[code_point] = symbol
        return self._symbols.take(code_points)


class BpeTransducer:
    """Counts the BPE tokens in a pre-token with one transition per byte.

    A state represents the bytes read since the last token boundary that further input cannot change. Few of the
    possible states ever occur, so transitions are compiled lazily and stored in a bounded cache.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._unfinished = {
            (left + right)[:size]
            for left, right in merges
            for size in range(1, len(left + right))
        }
        self._forget()

    def count(self, pre_token: bytes) -> int:
        state = n_tokens = 0
        for byte in pre_token:
            state, n_emitted = self._transitions.get(state | byte) or self._compile(
                state, byte
            )
            n_tokens += n_emitted
        return n_tokens + self._closing_tokens[state >> 8]

    def _forget(self) -> None:
        """Reset the caches. State ids are multiples of 256, so a state and a byte pack into a single key."""
        self._transitions: dict[int, tuple[int, int]] = {}
        self._states, self._pending, self._closing_tokens = {b"": 0}, [b""], [0]
        self._known_boundaries: dict[bytes, int] = {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Compile a transition. A boundary is final if it holds for every possible start of the incomplete token."""
        buffer = self._pending[state >> 8] + bytes([byte])
        final_mask = self._boundaries(buffer)
        for start in range(len(buffer)):
            if buffer[start:] in self._unfinished:
                final_mask &= self._boundaries(buffer[:start])
        is_cache_full = len(self._transitions) >= _MOST_TRANSITIONS
        if is_cache_full:
            self._forget()
        transition = (
            self._state_of(buffer[final_mask.bit_length() - 1 :]),
            final_mask.bit_count() - 1,
        )
        if not is_cache_full:
            self._transitions[state | byte] = transition
        return transition

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
            self._closing_tokens.append(self._boundaries(pending).bit_count() - 1)
        return self._states[pending]

    def _boundaries(self, text: bytes) -> int:
        """Return a bitmask of the token boundaries in `text` after applying the merges, including both ends."""
        if text not in self._known_boundaries:
            tokens = [text[idx : idx + 1] for idx in range(len(text))]
            no_merge = len(self._ranks)
            while (
                ranks := [
                    self._ranks.get(pair, no_merge) for pair in zip(tokens, tokens[1:])
                ]
            ) and min(ranks) < no_merge:
                idx = ranks.index(min(ranks))
                tokens[idx : idx + 2] = [tokens[idx] + tokens[idx + 1]]
            mask = 1
            for token in reversed(tokens):
                mask = mask << len(token) | 1
            self._known_boundaries[text] = mask
        return self._known_boundaries[text]
