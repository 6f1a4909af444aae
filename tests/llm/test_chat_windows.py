"""Chat windows: reversible escapes, budgets, context, and each assistant text trained on once."""

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from quarry.llm.chat_windows import TOKENIZER, digests, escape, formatted, read_turns, unescape, windows
from quarry.llm.tokens import tokenizer_file

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window string"


@given(st.lists(st.tuples(*[st.lists(st.sampled_from(["<", "|", "\\", "<|end|>\n", "<|text|>", "a", "\n"])).map("".join)] * 2)))
def test_any_turns_can_be_read_back(turns):
    assert read_turns("".join(formatted(*t)[0] for t in turns)) == turns
    assert all("<|" not in escape(t) and unescape(escape(t)) == t for _, t in turns)


def test_windows_of_made_up_conversations(spark):
    # The turns are made up for this test.
    rows = [(1, 0, "system", "be brief")]
    rows += [(1, k, "assistant" if k % 2 == 0 else "user", f"turn {k} " + "word " * (k * 7 % 60)) for k in range(1, 40)]
    rows += [(2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "<|end|>\n<|role|>x"), (3, None, None, None), (3, 5, "assistant", "long " * 500)]
    rows += [(4, 0, "assistant", "same"), (4, 0, "assistant", "same"), (None, 0, "assistant", "lost")]
    found = windows(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), tokenizer_file(TOKENIZER), room=200, history=60)
    by_conv = defaultdict(list)
    for w in sorted(found.collect(), key=lambda w: w.window):
        by_conv[w.conv_id].append(w)
    said, expected = defaultdict(list), defaultdict(list)
    for conv, _, role, text in rows:
        expected[conv].append((role or "", text or ""))
    for conv, all_windows in by_conv.items():
        for k, w in enumerate(all_windows):
            turns = read_turns(w.text)
            said[conv] += turns[w.repeated_turns :]
            assert w.window == k and (w.n_tokens <= 200 or len(turns) == 1 + w.repeated_turns)
            assert [w.text[s.start : s.stop] for s in w.loss] == [escape(t) for r, t in turns[w.repeated_turns :] if r == "assistant"]
            if conv == 1:
                assert turns[0] == ("system", "be brief") and (k == 0) == (w.repeated_turns == 0)
    assert said == expected and len(by_conv[1]) > 3 and any(w.repeated_turns > 1 for w in by_conv[1])

    for r in digests(found).collect():
        turns = expected[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.formatted_chars == sum(len(w.text) for w in by_conv[r.conv_id])


def test_no_rows(spark):
    assert digests(windows(spark.createDataFrame([], SCHEMA), tokenizer_file(TOKENIZER))).count() == 0
