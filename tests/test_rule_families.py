"""Every shipped rule written with the rule-family builders fails exactly the rows its own SQL fails."""

import pytest
from pyspark.sql import functions as F

from release_audit.contract import Contract, RuleSpec
from release_audit.functions import rules as R
from release_audit.operators.rules import evaluate_rules, flag_name
from release_audit.plans.release import Deliveries

TERMS = [12, 24, 36, 48, 60, 84, 120, 180, 240, 300, 360, 420]
FEE_CODES = ["POST", "DOT", "C2", "M", "D", "S", "B", "BANK CHARGES", "ADJUST", "ADJUST2", "AMAZONFEE",
             "CRUK", "TEST001", "TEST002"]


def families(states):
    return {
        "loans": {
            "C1": R.check_not_null("approval_date"),
            "C2": R.check_not_null("gross_approval", "sba_guaranteed"),
            "C3": R.check_not_null("loan_status"),
            "C4": R.check_not_null("interest_rate"),
            "C5": R.check_not_null("business_type"),
            "C6": R.check_required_when("interest_rate", "approval_fy >= 2010"),
            "V1": R.check_allowed("loan_status", ["PIF", "EXEMPT", "CANCLD", "CHGOFF", "COMMIT"]),
            "V2": R.check_allowed("project_state", states, null_fails=True),
            "V3": R.check_pattern("borrower_zip", r"^[0-9]{5}$", null_fails=True),
            "V4": R.check_range("gross_approval", low=0, low_closed=False),
            "V5": R.check_range("interest_rate", 0, 25),
            "V6": R.check_range("interest_rate", 0, 2, inside=True, high_closed=False),
            "V7": R.check_range("term_months", 1, 480, null_fails=True),
            "V8": R.check_range("jobs_supported", low=0),
            "V9": R.check_pattern("naics_code", r"^[0-9]{6}$", null_fails=True),
            "V10": R.check_allowed("business_type", ["CORPORATION", "INDIVIDUAL", "PARTNERSHIP"]),
            "X1": R.check_ordered("sba_guaranteed", "gross_approval"),
            "X2": R.check_fiscal_year("approval_fy", "approval_date", 10),
            "X3": R.check_iff("loan_status = 'CHGOFF'", "charge_off_date IS NOT NULL"),
            "X4": R.check_required_when("paid_in_full_date", "loan_status = 'PIF'"),
            "X5": R.check_ordered("approval_date", "charge_off_date"),
            "X6": R.check_ordered("charge_off_amount", "gross_approval"),
            "X7": R.check_ordered("approval_date", "as_of_date"),
            "X8": R.check_ordered("approval_date", "first_disbursement_date"),
            "K1": R.check_allowed("term_months", TERMS),
            "U1": R.check_unique_key(),
        },
        "retail": {
            "C1": R.check_not_null("invoice"),
            "C2": R.check_not_null("customer_id"),
            "C3": R.check_not_null("description"),
            "V1": R.check_range("quantity", 0, 0, inside=True),
            "V2": R.check_range("price", low=0),
            "V3": R.check_forbidden("price = 0", "quantity > 0"),
            "V4": R.check_pattern("invoice", r"^[AC]?[0-9]{6}$"),
            "X1": R.check_forbidden("invoice LIKE 'C%'", "quantity > 0"),
            "X2": R.check_forbidden("invoice NOT LIKE 'C%'", "quantity < 0"),
            "K1": R.check_special_codes("stock_code", FEE_CODES, ["GIFT"]),
            "U1": R.check_unique_key(),
        },
    }


@pytest.mark.parametrize("dataset", ["loans", "retail"])
def test_families_express_every_rule(spark, data_root, dataset):
    d = Deliveries.from_dir(spark, f"{data_root}/sf0.01")
    contract = d.contracts[dataset]
    states = list(contract.allowed.get("states", ())) or ["unused"]
    built = families(states)[dataset]
    assert set(built) == {r.rule_id for r in contract.rules}
    rebuilt = Contract(contract.dataset, contract.columns,
                       tuple(RuleSpec(f"{r.rule_id}_family", r.severity, built[r.rule_id], r.columns)
                             for r in contract.rules), contract.settings)
    keyed = d.release_set(dataset).keyed
    both = evaluate_rules(evaluate_rules(keyed, contract), rebuilt)
    diffs = both.agg(*[F.count_if(F.col(flag_name(r)) != F.col(f"failed__{r.rule_id}_family")).alias(r.rule_id)
                       for r in contract.rules]).collect()[0].asDict()
    fired = both.agg(*[F.count_if(F.col(flag_name(r))).alias(r.rule_id) for r in contract.rules]).collect()[0]
    assert all(v == 0 for v in diffs.values()), diffs
    assert sum(fired.asDict().values()) > 0
