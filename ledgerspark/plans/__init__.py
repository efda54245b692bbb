"""Composite jobs: the daily warehouse batch, the loan review cycle, the fraud
model notebook and caller-supplied SQL reports."""
