"""Token alignment against one text at a time and all pairs of its tokens."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from sillage.llm.token_alignment import aligned, byte_level_alphabet

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    at, out = 0, []
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def brute_force(texts):
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    alphabet, rows, linked = byte_level_alphabet(), {}, {}
    for i, text in enumerate(texts):
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(x)) for x in a]
        pieces = [b_model.id_to_piece(x) for x in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(b, pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            rows[i], linked[i] = [0, 0, 0, 0, ""], []
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        linked[i] = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        groups, start = [], 0
        for cut in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            groups.append("|".join(",".join(str(x) for x, (s, e) in zip(ids, at) if start <= s < cut)
                                   for ids, at in ((a, a_spans), (b, b_spans))))
            start = cut
        rows[i] = [len(a), len(b), len(groups), len(linked[i]), hashlib.sha256(";".join(groups).encode()).hexdigest()]
    counts = Counter(pair for pairs in linked.values() for pair in pairs)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return {i: (*rows[i], sum(counts[p] == best[p[1]] for p in linked[i]), sum(counts[p] for p in linked[i])) for i in rows}


def test_alignment_equals_brute_force(spark):
    pick = random.Random(3)
    words = ["the", "The", "unbelievable", "straße", "日本語", "naïve", "x=1;", "1234567", "aaaaaaaa", "🙂", "re-use", "\n", "  ",
             "antidisestablishment", "</s>", "<|endoftext|>", "\t", "don't", "A", "ﬁ"]
    texts = [" ".join(pick.choices(words, k=pick.randrange(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "a", " leading", "trailing ", "\x00", "é", texts[0], f"a{' ' * 3000}b\n", "x" * 3000]
    rows = aligned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *FILES).collect()
    expected = brute_force(texts)
    assert sum(x[0] > 0 for x in expected.values()) > 50
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows} == expected


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "cat"), (1, "cat"), (1, "cat")], "doc_id long, text string")
    assert {(r.n_links, r.count_sum) for r in aligned(docs, *FILES).collect()} == {(1, 3)}
    assert aligned(docs, *FILES).count() == 3
    assert aligned(docs.limit(0), *FILES).isEmpty()
