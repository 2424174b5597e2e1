"""Preference pairs; all turns here are made up for the test."""

from meterline.llm.preferences import format_preferences


def test_shared_prompt_and_masks(spark):
    turns = lambda pair, side, *said: [(pair, side, i, *t, "") for i, t in enumerate(said)]
    rows = turns(1, "chosen", ("user", "hi"), ("assistant", "yes"), ("user", "é?"), ("assistant", "漢字 ok"))
    rows += turns(1, "rejected", ("user", "hi"), ("assistant", "yes"), ("user", "é?"), ("assistant", "no"), ("user", "?"), ("assistant", ""))
    rows += turns(2, "chosen", ("user", "a")) + turns(2, "rejected", ("user", "a")) + turns(3, "chosen", ("assistant", None), (None, "x"))
    rows += turns(4, "chosen", ("user", "a"), ("assistant", "b")) * 2 + turns(4, "rejected", ("user", "a"))
    rows += [(None, "chosen", None, "user", "z", "")]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string, prompt string")).collect()}
    turn = "<|im_start|>{}\n{}<|im_end|>\n".format
    one = got[1]
    assert one.prompt_turns == 3 and one.prompt == turn("user", "hi") + turn("assistant", "yes") + turn("user", "é?")
    assert one.chosen == turn("assistant", "漢字 ok") and one.rejected == turn("assistant", "no") + turn("user", "?") + turn("assistant", "")
    assert [one.chosen[s.start : s.end] for s in one.chosen_mask] == ["漢字 ok"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_mask] == ["no", ""]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == (turn("user", "a"), "", "")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", turn("assistant", "") + turn("", "x"), "")
    assert (got[4].prompt, got[4].chosen, got[4].rejected) == (turn("user", "a"), turn("assistant", "b"), "")
    assert got[None].chosen == turn("user", "z")


def test_no_turns(spark):
    assert format_preferences(spark.createDataFrame([], "pair_id long, side string, turn int, role string, text string")).count() == 0
