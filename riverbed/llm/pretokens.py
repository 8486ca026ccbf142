"""Split text into the pieces that byte-level BPE merges within, without regex.

Every character gets a class from a table over all code points, refined by its
neighbours (last blank of a run, apostrophe before a contraction). Each class is
a transition function on the splitter's states. Composing functions is
associative, so the text is cut into blocks whose functions are composed side by
side; the state at each block's start follows from them, and one more pass finds
every boundary. All steps are numpy operations on whole blocks.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import functools

import numpy as np
import tiktoken

# Character classes.
LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LAST_BLANK, SHORT_QUOTE, LONG_QUOTE, TEXT_END = range(9)
# States: which kind of piece is open. QUOTE_1 and QUOTE_2 wait for one or two more letters of a contraction.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACE, BLANKS, QUOTE_1, QUOTE_2 = range(8)

# Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _rules() -> tuple[np.ndarray, np.ndarray]:
    """(next state, starts a piece) by class and state."""
    step = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    opened = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS, LEADING_SPACE: SPACE,
              LAST_BLANK: CLOSED, SHORT_QUOTE: QUOTE_1, LONG_QUOTE: QUOTE_2, TEXT_END: CLOSED}
    for kind, state in opened.items():
        step[kind] = state
    joined = [(LETTER, LETTERS, LETTERS), (LETTER, SPACE, LETTERS), (LETTER, QUOTE_2, QUOTE_1), (LETTER, QUOTE_1, CLOSED),
              (NUMBER, NUMBERS, NUMBERS), (NUMBER, SPACE, NUMBERS), (BLANK, BLANKS, BLANKS)]
    joined += [(kind, state, OTHERS) for kind in (OTHER, SHORT_QUOTE, LONG_QUOTE) for state in (OTHERS, SPACE)]
    for kind, state, then in joined:
        step[kind, state], starts[kind, state] = then, False
    return step, starts


STEP, STARTS = _rules()


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Every function that classes in a row can compose to, and the table (function, next class) -> function."""
    known = {tuple(range(8)): 0}
    table, waiting = [], [tuple(range(8))]
    for f in waiting:  # grows while new compositions appear
        row = []
        for kind in range(9):
            g = tuple(int(STEP[kind, s]) for s in f)
            if g not in known:
                known[g] = len(known)
                waiting.append(g)
            row.append(known[g])
        table.append(row)
    return np.array(waiting, np.uint8), np.array(table, np.uint16)


FUNCTIONS, COMPOSED = _functions()


@functools.cache
def class_table() -> np.ndarray:
    """Class of every code point: letter, number, blank or other.

    The tokenizer library is asked, since its letters are newer than Python's: between ``a``
    and ``1`` a letter merges with the one and a number with the other. Planes without
    letters are left out."""
    points = np.array([*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)])
    ranks = {bytes([b]): b for b in range(256)} | {b"a" + bytes([b]): 256 + b for b in range(256)}
    ranks |= {bytes([b]) + b"1": 512 + b for b in range(256) if b != ord("a")}
    probe = tiktoken.Encoding("classes", pat_str=r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+", mergeable_ranks=ranks, special_tokens={})
    ids = np.array(probe.encode_ordinary("".join(f"a{chr(c)}1" for c in points)))
    first = np.flatnonzero((ids == ord("a")) | (ids >= 256) & (ids < 512))
    table = np.full(0x110000, OTHER, np.uint8)
    table[points[ids[first] != ord("a")]] = LETTER
    table[points[ids[np.append(first[1:], len(ids)) - 1] >= 512]] = NUMBER
    table[WHITE_SPACE] = BLANK
    return table


def classify(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of each character; ``ends`` are the positions of the separators after each text."""
    kinds = class_table()[points]
    kinds[ends] = TEXT_END
    after = np.append(kinds[1:], np.uint8(TEXT_END))
    last = (kinds == BLANK) & (after != BLANK) & (after != TEXT_END)
    quotes = np.flatnonzero(points == ord("'"))
    kinds[last] = np.where(points[last] == ord(" "), LEADING_SPACE, LAST_BLANK)
    if len(quotes):
        padded = np.append(points, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_QUOTE
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG_QUOTE
    return kinds


def piece_starts(kinds: np.ndarray, length: int = 256) -> np.ndarray:
    """Positions at which a piece begins."""
    n = len(kinds)
    blocks = max(1, -(-n // length))
    padded = np.full(length * blocks, TEXT_END, np.uint8)
    padded[:n] = kinds
    columns = np.ascontiguousarray(padded.reshape(blocks, length).T).astype(np.intp)
    composed, size = COMPOSED.T.ravel().astype(np.intp), len(FUNCTIONS)
    whole = np.zeros(blocks, np.intp)
    for column in columns:  # compose the functions of all blocks, one character of each at a time
        whole = composed.take(column * size + whole)
    state = np.zeros(blocks, np.intp)
    for i, f in enumerate(whole[:-1].tolist()):
        state[i + 1] = FUNCTIONS[f, state[i]]
    found, starts, step = np.empty((length, blocks), bool), STARTS.ravel(), STEP.ravel().astype(np.intp)
    for i, column in enumerate(columns):
        at = column * 8 + state
        found[i], state = starts.take(at), step.take(at)
    return np.flatnonzero(found.T.ravel()[:n])


def pieces(texts: list[str | None]) -> tuple[list[bytes], list[int]]:
    """The pieces of all texts in order, and for each text the index after its last piece.

    After each text stands one separator piece, which the index does not count:
    text i has the pieces ``[ends[i - 1] + 1 : ends[i]]`` (the first from 0).
    """
    joined = "\n".join([*(t or "" for t in texts), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t or "") + 1 for t in texts]) - 1
    begins = piece_starts(classify(points, ends))
    data = joined.encode("utf-8", "replace")
    at = begins
    if len(data) != len(points):
        widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        at = (np.cumsum(widths) - widths)[begins]
    cuts = at.tolist()
    return [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])], np.searchsorted(begins, ends).tolist()
