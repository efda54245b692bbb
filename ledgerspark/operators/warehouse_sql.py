"""DuckDB SQL that states the curated and split tables, for checking the Spark
jobs against an independent engine.  Each report's reference SQL is this
prefix of common table expressions followed by its own SELECT, over views
named after the landed tables."""

from __future__ import annotations

from ledgerspark.functions.text import WHITESPACE_CLASS


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _fold(x: str) -> str:
    return f"replace(replace(strip_accents({x}), 'đ', 'd'), 'Đ', 'D')"


def _clean(x: str) -> str:
    return _fold(f"lower({_strip(x)})")


def _part(i: int) -> str:
    return _clean(f"string_split(placeOfPermanent, ' - ')[{i}]")


CURATED_ACCOUNTS = f"""curated_accounts AS (
  SELECT userID, userID AS profileID, {_strip('username')} AS username, status,
         {_clean('firstname')} AS firstname, {_clean('middlename')} AS middlename,
         {_clean('lastname')} AS lastname, lower(banktype) AS banktype,
         {_strip('accountPayID')} AS accountPayID, surplus, lower(gender) AS gender,
         {_part(1)} AS ward, {_part(2)} AS district, {_part(3)} AS city,
         dateOfBirth, {_strip('citizenID')} AS citizenID,
         date_trunc('second', createDate) AS createDate, dt
  FROM (SELECT DISTINCT * FROM account_feed))"""

CURATED_LOANS = f"""curated_loans AS (
  SELECT loanID, {_strip('accountPayID')} AS accountPayID,
         date_trunc('second', createDate) AS createDate,
         try_strptime(expire, '%Y-%m-%d %H:%M:%S') AS expire, lower(period) AS period,
         rate, loan, lower(reason) AS reason, lower(job) AS job, yoj, dt
  FROM (SELECT DISTINCT * FROM loan_feed WHERE loan >= 0 AND yoj < 50))"""

CURATED_SAVINGS = f"""curated_savings AS (
  SELECT savingID, {_strip('accountPayID')} AS accountPayID, money, lower(status) AS status,
         {_fold('lower(savingType)')} AS savingType,
         date_trunc('second', createDate) AS createDate,
         try_strptime(expire, '%Y-%m-%d %H:%M:%S') AS expire, lower(period) AS period, rate, dt
  FROM (SELECT DISTINCT * FROM saving_feed WHERE money >= 0))"""

CURATED_TRANSACTIONS = f"""curated_transactions AS (
  SELECT transID, lower(toBankType) AS toBankType,
         {_strip('fromBankAccount')} AS fromBankAccount, {_strip('toBankAccount')} AS toBankAccount,
         amount, lower({_strip('method')}) AS method, lower(status) AS status, fees, surplus,
         {_fold('lower(savingType)')} AS savingType, {_clean('content')} AS content,
         date_trunc('second', createDate) AS createDate, dt
  FROM (SELECT DISTINCT * FROM transaction_feed WHERE amount >= 0 AND surplus >= 0))"""

SPLIT_ACCOUNTPAYMENT = """w_accountpayment AS (
  SELECT a.accountPayID, a.userID, b.bankID, try_cast(a.surplus AS DECIMAL(12,2)) AS surplus,
         a.status, a.createDate
  FROM curated_accounts a LEFT JOIN banks b ON a.banktype = lower(b.aliasName))"""

SPLIT_ACCOUNTINFO = """w_accountinfo AS (
  SELECT userID, username, status, profileID, createDate FROM curated_accounts)"""

SPLIT_LOAN = """w_loan AS (
  SELECT loanID, accountPayID, loan, reason, job, try_cast(yoj AS DECIMAL(4,2)) AS yoj,
         createDate, expire, period, try_cast(rate AS DECIMAL(4,1)) AS rate,
         CAST(NULL AS VARCHAR) AS status, CAST(NULL AS INTEGER) AS bad,
         CAST(NULL AS TIMESTAMP) AS paymentDate
  FROM curated_loans)"""

SPLIT_SAVINGDEPOSIT = f"""w_savingdeposit AS (
  SELECT s.savingID, s.accountPayID, try_cast(s.money AS DECIMAL(12,2)) AS money, s.status,
         p.typeID, s.createDate, s.expire, s.period, try_cast(s.rate AS DECIMAL(4,1)) AS rate
  FROM curated_savings s LEFT JOIN purposes p ON s.savingType = {_fold('lower(p.name)')})"""

SPLIT_MONEYTRANSACTION = f"""w_moneytransaction AS (
  SELECT t.transID, t.fromBankAccount, t.toBankAccount,
         try_cast(t.amount AS DECIMAL(12,2)) AS amount, t.method, t.status,
         try_cast(t.surplus AS DECIMAL(12,2)) AS surplus, try_cast(t.fees AS DECIMAL(7,2)) AS fees,
         p.typeID, t.content, t.createDate
  FROM curated_transactions t LEFT JOIN purposes p ON t.savingType = {_fold('lower(p.name)')})"""


def with_tables(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
