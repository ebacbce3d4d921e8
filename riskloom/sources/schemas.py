"""Table specifications: names, CSV file names, column types and required columns."""

from __future__ import annotations

from dataclasses import dataclass

from riskloom.functions.sql_text import quoted


@dataclass(frozen=True)
class TableSpec:
    """An input table's schema. ``required`` columns must exist; undeclared columns are allowed."""

    name: str
    csv_name: str
    types: dict[str, str]
    required: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The declared columns as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.types.items()
        )


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


def _numbered_columns(data_type: str, prefix: str, count: int) -> dict[str, str]:
    return {f"{prefix}_{number}": data_type for number in range(1, count + 1)}


def _table(
    name: str,
    required: dict[str, str],
    optional: dict[str, str],
    csv_name: str | None = None,
) -> TableSpec:
    return TableSpec(
        name, csv_name or f"{name}.csv", required | optional, tuple(required)
    )


_LOAN_REQUEST_TYPES = (
    _columns_of_type(
        "double", "amt_credit", "amt_annuity", "amt_goods_price", "amt_income_total"
    )
    | _columns_of_type("double", "cnt_fam_members")
    | _numbered_columns("double", "ext_source", 3)
    | _columns_of_type("bigint", "days_birth")
)
_APPLICANT_DETAIL_TYPES = (
    _columns_of_type(
        "string", "contract_type", "gender", "owns_car", "owns_home", "income_type"
    )
    | _columns_of_type(
        "string", "education", "family_status", "housing_type", "occupation"
    )
    | _columns_of_type(
        "string", "employer_sector", "employer_name", "weekday_applied", "wall_material"
    )
    | _columns_of_type(
        "bigint", "cnt_children", "days_employed", "days_registered", "days_id_issued"
    )
    | _columns_of_type("bigint", "days_phone_changed", "region_rating", "hour_applied")
    | _columns_of_type("double", "car_age", "region_density")
    | _numbered_columns("bigint", "flag_contact", 6)
    | _numbered_columns("bigint", "flag_address", 6)
    | _numbered_columns("bigint", "flag_document", 16)
    | _numbered_columns("double", "cnt_enquiry", 6)
    | _numbered_columns("double", "cnt_circle", 4)
    | _numbered_columns("double", "building", 25)
)
APPLICATION_FEATURE_TYPES = _LOAN_REQUEST_TYPES | _APPLICANT_DETAIL_TYPES

_PREVIOUS_LOAN_KEY_TYPES = _columns_of_type("bigint", "sk_id_curr", "sk_id_prev")

LABELLED_APPLICATIONS = _table(
    "application_train",
    required={"sk_id_curr": "bigint", "target": "int"} | _LOAN_REQUEST_TYPES,
    optional=_APPLICANT_DETAIL_TYPES,
)
UNLABELLED_APPLICATIONS = _table(
    "application_test",
    required={"sk_id_curr": "bigint"} | _LOAN_REQUEST_TYPES,
    optional=_APPLICANT_DETAIL_TYPES,
)
BUREAU = _table(
    "bureau",
    required=_columns_of_type("bigint", "sk_id_curr", "sk_id_bureau")
    | {"amt_credit_sum": "double", "days_credit": "bigint"},
    optional=_columns_of_type("string", "credit_state", "credit_type"),
)
BUREAU_BALANCE = _table(
    "bureau_balance",
    required={"sk_id_bureau": "bigint", "months_balance": "bigint", "status": "string"},
    optional={},
)
PREVIOUS_APPLICATIONS = _table(
    "previous_application",
    required=_PREVIOUS_LOAN_KEY_TYPES
    | _columns_of_type("double", "amt_application", "rate_down_payment"),
    optional={
        "product_type": "string",
        "decision": "string",
        "days_decision": "bigint",
    },
)
INSTALLMENTS = _table(
    "installments_payments",
    required={"row_no": "bigint"}
    | _PREVIOUS_LOAN_KEY_TYPES
    | _columns_of_type(
        "double", "days_instalment", "days_entry_payment", "amt_payment"
    ),
    optional={"num_instalment": "bigint"},
)
POS_CASH = _table(
    "pos_cash_balance",
    required=_PREVIOUS_LOAN_KEY_TYPES
    | {"sk_dpd": "bigint", "cnt_instalment": "double"},
    optional={"months_balance": "bigint"},
    csv_name="POS_CASH_balance.csv",
)
CREDIT_CARDS = _table(
    "credit_card_balance",
    required=_PREVIOUS_LOAN_KEY_TYPES
    | _columns_of_type(
        "double", "amt_balance", "amt_credit_limit_actual", "amt_payment_total_current"
    ),
    optional={"months_balance": "bigint"},
)
SCORE_LOG = _table(
    "score_log",
    required={"applicant_id": "bigint"}
    | _columns_of_type("string", "model_name", "set_name")
    | {"target": "int", "p": "double"},
    optional={"fold_no": "int", "amt_credit": "double"},
)
DELIVERED_LINES = _table(
    "csv_lines",
    required=_columns_of_type("bigint", "delivery_id", "line_no")
    | _columns_of_type("string", "file_name", "line_text"),
    optional={},
)
SAVED_MODELS = _table(
    "saved_models", required={"model_id": "bigint", "threshold": "double"}, optional={}
)
SAVED_FEATURES = _table(
    "saved_features",
    required={"model_id": "bigint", "feature_no": "int", "feature": "string"}
    | _columns_of_type("double", "fill_value", "mean_value", "scale_value"),
    optional={},
)
SAVED_CATEGORIES = _table(
    "saved_categories",
    required={
        "model_id": "bigint",
        "feature": "string",
        "category": "string",
        "code": "int",
    },
    optional={},
)
SAVED_TREE_NODES = _table(
    "saved_tree_nodes",
    required={"model_id": "bigint", "member_name": "string"}
    | _columns_of_type(
        "int", "tree_no", "node_no", "input_no", "left_node", "right_node"
    )
    | _columns_of_type("double", "split_value", "leaf_value"),
    optional={},
)

SAVED_MODEL_TABLES = (SAVED_MODELS, SAVED_FEATURES, SAVED_CATEGORIES, SAVED_TREE_NODES)
APPLICATION_TABLES = (LABELLED_APPLICATIONS, UNLABELLED_APPLICATIONS)
HISTORY_TABLES = (
    BUREAU,
    PREVIOUS_APPLICATIONS,
    POS_CASH,
    INSTALLMENTS,
    BUREAU_BALANCE,
    CREDIT_CARDS,
)
# The eight inputs of a scoring run. Missing tables are reported in this order.
REQUIRED_INPUTS = APPLICATION_TABLES + HISTORY_TABLES
