"""Declared schemas of the landed inputs and of the warehouse tables.

Every input is read with one of these schemas; nothing is inferred except in
the ad hoc CSV import mode.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T
from pyspark.sql.types import StructType

_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(DECIMAL\((\d+),(\d+)\)|\w+)\s*(?:,|$)")


def _schema(columns: str) -> StructType:
    """A schema from ``name TYPE, ...`` text (the types used in this package)."""
    fields = []
    for m in _FIELD.finditer(columns):
        name, kind, p, s = m.groups()
        dtype = T.DecimalType(int(p), int(s)) if p else _TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return StructType(fields)


# Raw inputs, as landed.
BANKS = _schema(
    "bankID INT, bankName STRING, aliasName STRING, description STRING, "
    "status INT, dateOfEstablishment DATE"
)
PURPOSES = _schema("typeID INT, name STRING, description STRING")
ACCOUNT_FEED = _schema(
    "userID BIGINT, username STRING, password STRING, status INT, firstname STRING, "
    "middlename STRING, lastname STRING, banktype STRING, accountPayID STRING, "
    "surplus DOUBLE, gender STRING, placeOfPermanent STRING, dateOfBirth STRING, "
    "citizenID STRING, createDate TIMESTAMP_NTZ, dt DATE"
)
CREDIT_HISTORY = _schema(
    "citizenID STRING, mortdue DECIMAL(10,2), value DECIMAL(10,2), derog DECIMAL(10,0), "
    "delinq DECIMAL(10,2), clage DECIMAL(10,5), ninq DECIMAL(10,0), clno DECIMAL(10,0), "
    "debtinc DECIMAL(10,5)"
)
LOAN_FEED = _schema(
    "loanID BIGINT, accountPayID STRING, createDate TIMESTAMP_NTZ, expire STRING, "
    "period STRING, rate DOUBLE, loan INT, mortdue DECIMAL(10,2), value DECIMAL(10,2), "
    "reason STRING, job STRING, yoj DOUBLE, derog DECIMAL(10,0), delinq DECIMAL(10,2), "
    "clage DECIMAL(10,5), ninq DECIMAL(10,0), clno DECIMAL(10,0), debtinc DECIMAL(10,5), "
    "dt DATE"
)
LOAN_DECISIONS = _schema(
    "decisionID BIGINT, loanID BIGINT, value STRING, decidedAt TIMESTAMP_NTZ"
)
SAVING_FEED = _schema(
    "savingID BIGINT, accountPayID STRING, money DOUBLE, status STRING, savingType STRING, "
    "createDate TIMESTAMP_NTZ, expire STRING, period STRING, rate DOUBLE, dt DATE"
)
TRANSACTION_FEED = _schema(
    "transID BIGINT, toBankType STRING, fromBankAccount STRING, toBankAccount STRING, "
    "amount DOUBLE, method STRING, status STRING, fees DOUBLE, surplus DOUBLE, "
    "savingType STRING, content STRING, createDate TIMESTAMP_NTZ, dt DATE"
)
CHANGE_LOG = _schema(
    "id BIGINT, table_name STRING, operation STRING, old_data STRING, new_data STRING, "
    "changed_at TIMESTAMP"
)
TRANSFER_MESSAGES = _schema("msgOffset BIGINT, arrival TIMESTAMP, value STRING")
API_LOG_LINES = _schema("filePath STRING, lineNo BIGINT, line STRING")
FRAUD_TRAINING = _schema(
    "amount DOUBLE, method STRING, surplus DOUBLE, type STRING, year INT, month INT, "
    "day INT, hour INT, minute INT, isFraud INT"
)

INPUTS: dict[str, StructType] = {
    "banks": BANKS,
    "purposes": PURPOSES,
    "account_feed": ACCOUNT_FEED,
    "credit_history": CREDIT_HISTORY,
    "loan_feed": LOAN_FEED,
    "loan_decisions": LOAN_DECISIONS,
    "saving_feed": SAVING_FEED,
    "transaction_feed": TRANSACTION_FEED,
    "change_log": CHANGE_LOG,
    "transfer_messages": TRANSFER_MESSAGES,
    "api_log_lines": API_LOG_LINES,
    "fraud_training": FRAUD_TRAINING,
}

# Curated zone.
CURATED_ACCOUNTS = _schema(
    "userID BIGINT, profileID BIGINT, username STRING, status INT, firstname STRING, "
    "middlename STRING, lastname STRING, banktype STRING, accountPayID STRING, "
    "surplus DOUBLE, gender STRING, ward STRING, district STRING, city STRING, "
    "dateOfBirth STRING, citizenID STRING, createDate TIMESTAMP_NTZ, dt DATE"
)
CURATED_LOANS = _schema(
    "loanID BIGINT, accountPayID STRING, createDate TIMESTAMP_NTZ, expire TIMESTAMP_NTZ, "
    "period STRING, rate DOUBLE, loan INT, reason STRING, job STRING, yoj DOUBLE, dt DATE"
)
CURATED_SAVINGS = _schema(
    "savingID BIGINT, accountPayID STRING, money DOUBLE, status STRING, savingType STRING, "
    "createDate TIMESTAMP_NTZ, expire TIMESTAMP_NTZ, period STRING, rate DOUBLE, dt DATE"
)
CURATED_TRANSACTIONS = _schema(
    "transID BIGINT, toBankType STRING, fromBankAccount STRING, toBankAccount STRING, "
    "amount DOUBLE, method STRING, status STRING, fees DOUBLE, surplus DOUBLE, "
    "savingType STRING, content STRING, createDate TIMESTAMP_NTZ, dt DATE"
)

# Warehouse tables (the split outputs).  Passwords are never stored.
WAREHOUSE: dict[str, StructType] = {
    "payment_type": PURPOSES,
    "bank": BANKS,
    "credithistory": CREDIT_HISTORY,
    "profileuser": _schema(
        "profileID BIGINT, firstname STRING, middlename STRING, lastname STRING, "
        "gender STRING, ward STRING, district STRING, city STRING, dateOfBirth DATE, "
        "citizenID STRING"
    ),
    "accountinfo": _schema(
        "userID BIGINT, username STRING, status INT, profileID BIGINT, "
        "createDate TIMESTAMP_NTZ"
    ),
    "accountpayment": _schema(
        "accountPayID STRING, userID BIGINT, bankID INT, surplus DECIMAL(12,2), "
        "status INT, createDate TIMESTAMP_NTZ"
    ),
    "moneytransaction": _schema(
        "transID BIGINT, fromBankAccount STRING, toBankAccount STRING, "
        "amount DECIMAL(12,2), method STRING, status STRING, surplus DECIMAL(12,2), "
        "fees DECIMAL(7,2), typeID INT, content STRING, createDate TIMESTAMP_NTZ"
    ),
    "loan": _schema(
        "loanID BIGINT, changeID BIGINT, accountPayID STRING, loan INT, reason STRING, "
        "job STRING, yoj DECIMAL(4,2), createDate TIMESTAMP_NTZ, expire TIMESTAMP_NTZ, "
        "period STRING, rate DECIMAL(4,1), status STRING, bad INT, "
        "paymentDate TIMESTAMP_NTZ"
    ),
    "savingdeposit": _schema(
        "savingID BIGINT, accountPayID STRING, money DECIMAL(12,2), status STRING, "
        "typeID INT, createDate TIMESTAMP_NTZ, expire TIMESTAMP_NTZ, period STRING, "
        "rate DECIMAL(4,1)"
    ),
}

# The six tables that a daily load fills, in load order.
DAILY_TABLES = (
    "accountinfo",
    "profileuser",
    "accountpayment",
    "loan",
    "savingdeposit",
    "moneytransaction",
)
