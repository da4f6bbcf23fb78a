from collections import Counter

from millrace.llm import words


def test_memories_share_one_limit(monkeypatch):
    monkeypatch.setattr(words, "MOST_PARTS", 10)
    monkeypatch.setattr(words, "_newer", 0)
    lengths, capitals = words.Memory(len), words.Memory(str.upper)
    for n in range(50):
        word = "a" * (n % 7) + str(n)
        assert lengths[word] == len(word) and capitals[word] == word.upper()
        assert sum(len(m) + len(m.older) for m in (lengths, capitals)) <= 10


def test_frequent_parts_are_made_once(monkeypatch):
    monkeypatch.setattr(words, "MOST_PARTS", 20)
    monkeypatch.setattr(words, "_newer", 0)
    made = Counter()
    memory = words.Memory(lambda part: made.update([part]) or len(part))
    for n in range(200):
        assert memory["often"] == 5 and memory[f"once {n}"] == len(f"once {n}")
    assert made["often"] == 1 and len(made) == 201


def test_long_parts_are_not_kept():
    lengths = words.Memory(len)
    assert lengths["a" * (words.LONG_PART + 1)] == words.LONG_PART + 1
    assert not lengths


def test_lines_after_a_space_are_put_together_from_words():
    made = []
    memory = words.TokenMemory(lambda part: made.append(part) or part.encode())
    assert memory[" is.\nThen"] == b" is.\nThen" and memory["\n"] == b"\n"
    assert sorted(made) == ["\n", " is", ".", "Then"]


def test_texts_share_the_look_up_of_their_words(monkeypatch):
    monkeypatch.setattr(words, "CHARS_AT_ONCE", 20)
    texts = ["a b b", "", " b  b ", "b\0 a", "a b"] * 5
    assert list(words.encode_texts(texts, words.TokenMemory(str.encode))) == [text.encode() for text in texts]
    assert list(words.encode_texts([], words.TokenMemory(str.encode))) == []
