"""Changed profit is explained in full, on orders made up for the test."""

from __future__ import annotations

from marginscope.operators.restatement import profit_restatement

from .example import ROWS, d, example_tables, m


def test_each_cause_is_told_apart(spark):
    earlier = example_tables(spark)
    current = example_tables(
        spark,
        customer_orders=[
            *(o for o in ROWS["customer_orders"] if o[0] != 104),
            (104, 2, d("2024-02-15"), m(5)),  # moved from customer 3 to 2
            (108, 1, d("2024-04-01"), m(0)),
            (109, None, d("2024-04-01"), None),  # no discount known: cost alone
        ],
        # Two more bolts for 102, a first line for 106, whose refund of 40 now counts.
        order_items=[*ROWS["order_items"], (8, 102, 1, 2), (9, 106, 1, 1), (10, 108, 1, 1), (11, 109, 1, 1)],
        refunds=[*ROWS["refunds"], (6, 102, m(7)), (7, 108, m(1)), (8, 107, m(9))],
    )
    rows = {r[0]: [float(v) for v in tuple(r)[1:]] for r in profit_restatement(earlier, current).collect()}
    # 101: 360 - 270 - 60 = 30, 102: 40; 103: 240 - 180 = 60; 104: 285 - 210 - 15 = 60.
    assert rows == {
        1: [70, 70 + 80 - 7 + 39, 39, 80, -7],
        2: [60, 60 + 60 + 25 - 40, 60, 25, -40],
        3: [60, 0, 0, -75, 15],
        None: [0, -60, -60, 0, 0],
    }


def test_equal_states_need_no_explanation(spark):
    assert profit_restatement(example_tables(spark), example_tables(spark)).collect() == []
