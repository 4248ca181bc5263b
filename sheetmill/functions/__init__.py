"""Column expressions and text helpers; nothing here shuffles or runs a job."""
