"""Model inputs as served, against the contracts' own values."""

import datetime as dt
import math

from sluice.operators.served_inputs import INPUTS, monitor_served_inputs, served_inputs

CONTRACT = "contract_number string, contract_awarded_amount double, purchase_orders_outstanding double, payments_made double, " \
    "remaining_contract_award_amount double, project_team_lbe_status string, has_outstanding_orders int, is_sole_source int"


def test_gaps_and_differences_by_month(spark):
    contracts = [(str(k), 100.0 + k, 5.0, 50.0, 20.0, "LBE" if k % 2 else None, k % 2, 0) for k in range(20)]
    clean = spark.createDataFrame(contracts, CONTRACT)
    served = [(k, *contracts[k][1:]) for k in range(10)]
    served[1] = (1, math.nan, *served[1][2:])  # missing and different
    served[2] = (2, *served[2][1:5], "lbe", *served[2][6:])  # different only
    served.append((99, *contracts[0][1:]))  # its contract is not in the clean table
    served.append((100, *contracts[0][1:]))  # no such prediction
    inputs = spark.createDataFrame(served, CONTRACT.replace("contract_number string", "pred_id long"))
    log = [(k, "m", str(k), dt.datetime(2024, 1 + k // 5, 15)) for k in range(10)] + [(99, "m", "gone", dt.datetime(2024, 1, 31)), (98, "m", "3", dt.datetime(2024, 1, 1))]
    log = spark.createDataFrame(log + log[:3], "pred_id long, model_name string, contract_no string, scored_at timestamp")
    rows = monitor_served_inputs(served_inputs(inputs, log), clean, clean).collect()
    assert len(rows) == 2 * len(INPUTS)
    found = {(r.month.month, r.column_name): (r.n, r.n_missing, r.n_skewed) for r in rows}
    assert found[1, "contract_awarded_amount"] == (6, 1, 1)
    assert found[1, "project_team_lbe_status"] == (6, 3, 1)
    assert found[2, "contract_awarded_amount"] == (5, 0, 0)
    methods = {r.column_name: r.method for r in rows}
    assert methods["contract_awarded_amount"] == "ks" and methods["is_sole_source"] == "z_test"
