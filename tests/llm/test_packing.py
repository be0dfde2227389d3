import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logtide.llm.packing import best_fit, encode, load_encoding, pack_documents, packed_tokens
from tests.llm.rows import ODD, documents, prose


@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_item_goes_where_it_fits_best(lengths):
    rows = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in rows if sum(lengths[k] for k in r) + lengths[i] <= 20]
        max(fits, key=lambda r: sum(lengths[k] for k in r)).append(i) if fits else rows.append([i])
    filled = lambda rows: sorted(sum(lengths[k] for k in r) for r in rows)
    assert filled(best_fit(lengths, 20)) == filled(rows)


def _ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_long_white_space_has_the_usual_tokens():
    encoding, pick = load_encoding(_ranks()), random.Random(5)
    for blanks in (" ", "\n", " \n", "\t \r\n", "\u3000 \xa0"):
        run = "".join(pick.choices(blanks, k=50_000))
        for text in (run, f"a{run}", f"{run}a b", f"one {run}\n2{run} !"):
            assert encode(encoding, text) == encoding.encode_ordinary(text)


def test_a_million_blanks_are_packed(spark):
    text = "a" + " " * 1_500_000 + "b"
    rows = pack_documents(documents(spark, [(1, text)]), _ranks()).collect()
    ids = {r["pieces"][0]: np.frombuffer(r["ids"], dtype="<i4")[:r["starts"][1]] for r in rows}
    assert load_encoding(_ranks()).decode(np.concatenate([ids[k] for k in sorted(ids)]).tolist()[:-1]) == text


def test_a_missing_vocabulary_is_named(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        packed_tokens(spark, "anywhere")


def test_packed_rows_give_all_texts_back(spark):
    ranks = _ranks()
    encoding = load_encoding(ranks)
    rows = [*ODD, *((i, prose(i, 40 * i)) for i in range(30))]
    parts = defaultdict(dict)
    for n, r in enumerate(pack_documents(documents(spark, rows).coalesce(1), ranks, size=256).collect()):
        ids, positions = (np.frombuffer(r[name], dtype="<i4") for name in ("ids", "position_ids"))
        assert len(ids) == len(positions) == 256
        for k, (a, b) in enumerate(zip(r["starts"], r["starts"][1:], strict=False)):
            parts[r["text_rows"][k], r["doc_ids"][k]][r["pieces"][k]] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    texts = []
    for (_, doc_id), pieces in parts.items():
        tokens = np.concatenate([pieces[k] for k in sorted(pieces)]).tolist()
        assert tokens.pop() == encoding.max_token_value + 1
        texts.append((doc_id, encoding.decode(tokens)))
    assert sorted(texts, key=str) == sorted(((i, t or "") for i, t in rows), key=str)


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), b"").collect() == []
