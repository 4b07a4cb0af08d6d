"""Words looked up in bulk are numbered as if each text were split by the word pattern."""

from cohortforge.llm.decontamination import WORD, WordNumbers

WORDS = {"a": 1, "über": 2, "x_y": 3, "c": 4}


def test_numbers_follow_the_word_pattern():
    texts = ["", "A über, (x_y) c-a \"Über\".", "   ", "a c\ta", "zz--c", "...", "don't a"]
    expected = [[WORDS.get(word, 0) for word in WORD.findall(text.lower())] for text in texts]
    assert [numbers.tolist() for numbers in WordNumbers(WORDS).read(texts)] == expected


def test_no_texts_and_no_words():
    assert WordNumbers(WORDS).read([]) == []
    assert [numbers.tolist() for numbers in WordNumbers({}).read(["a b"])] == [[0, 0]]
