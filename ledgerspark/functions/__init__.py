"""Column expressions shared by the jobs: text, time, money and term rules."""
