"""Cut texts at spaces that no tokenizer rule looks across, and remember what each part gave.

Words repeat far more often than they are new, so a tokenizer need only run on the new
ones. All memories of a process share one limit, as a Python worker outlives its stage and
would keep what earlier stages remembered. Parts not met for long are forgotten first.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_PARTS = 800_000
LONG_PART = 200
CHARS_AT_ONCE = 8_000_000  # of texts whose parts are looked up together
MARKS = '.,;:!?"#$%&*+-/=@^_~'  # no apostrophes, which join to letters, and no brackets or bars, which end special tokens
_CUT = "\0 "
_two_blanks = re.compile(r"\s\s").search
_lone_space = re.compile(r"(?<=\S) (?=\S)")
_memories: WeakValueDictionary[int, Memory] = WeakValueDictionary()
_newer = 0  # parts that all memories took in since some were last forgotten


def _with_cuts(text: str) -> str:
    return _lone_space.sub(_CUT, text) if _two_blanks(f" {text} ") else text.replace(" ", _CUT)


def spaced_parts(text: str) -> list[str]:
    """``text`` cut before each single space that stands between two non-blank characters.

    Byte-level tokenizers join a space to what follows it, so these cuts always are token borders.
    """
    return [text] if "\0" in text else _with_cuts(text).split("\0")


class Memory(dict):
    """``memory[part]`` is ``make(part)``, kept for the next time unless the part is very long.

    When all memories together took in half of ``MOST_PARTS``, their parts become ``older``, and what
    was older until then is forgotten. An older part that is met again is taken over, not made anew.
    """

    def __init__(self, make: Callable):
        super().__init__()
        self.make, self.older = make, {}
        _memories[id(self)] = self

    def __missing__(self, part):
        global _newer
        made = self.older.pop(part, None)
        if made is None:
            made = self.make(part)
        if len(part) <= LONG_PART:
            if 2 * _newer >= MOST_PARTS:
                for memory in list(_memories.values()):
                    memory.older = dict(memory)
                    memory.clear()
                _newer = 0
            _newer += 1
            self[part] = made
        return made


class TokenMemory(Memory):
    """Packed token ids of parts, where parts that are several words and marks are put together from these.

    Between a letter and the punctuation that ends a part, and around a single line break, byte-level
    tokenizers always have a token border. So only plain words take up memory and work.
    """

    def __missing__(self, part: str) -> bytes:
        word = part.rstrip(MARKS)
        if len(word) < len(part) and word[-1:].isalpha():
            return self[word] + self[part[len(word):]]
        if "\n" in part.strip() and not _two_blanks(part):
            return self["\n"].join([self[line] for line in part.split("\n")])
        return super().__missing__(part)


def encode_texts(texts: Iterable[str], known: TokenMemory) -> Iterator[bytes]:
    """The packed token ids of each text; parts that texts near each other share are looked up once."""
    some, chars = [], 0
    for text in texts:
        some.append(text)
        chars += len(text)
        if chars >= CHARS_AT_ONCE:
            yield from _encode_together(some, known)
            some, chars = [], 0
    if some:
        yield from _encode_together(some, known)


def _encode_together(texts: list[str], known: TokenMemory) -> Iterator[bytes]:
    parts = pc.split_pattern(pa.array(["" if "\0" in text else _with_cuts(text) for text in texts], pa.large_string()), "\0")
    different = parts.flatten().dictionary_encode()
    ids = pa.array([known[part] for part in different.dictionary.to_pylist()], pa.large_binary()).take(different.indices)
    _, ends, packed = ids.buffers()
    borders = np.frombuffer(ends, "int64")[parts.offsets.to_numpy()].tolist()
    for text, start, end in zip(texts, borders, borders[1:]):
        yield known[text] if "\0" in text else packed[start:end].to_pybytes() if end > start else b""
