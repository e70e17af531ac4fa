import pyarrow as pa

from eventlens.llm import words


def test_a_worker_may_begin_with_empty_texts(monkeypatch):
    monkeypatch.setattr(words, "_tables", {})  # as in a new Python worker
    for texts in ([None, ""], [""], [None], ["", "two words"]):
        found = [n for part in words.word_slices(pa.array(texts, pa.string())) for n in (part.bounds[1:] - part.bounds[:-1]).tolist()]
        assert found == [len((t or "").split()) for t in texts]
