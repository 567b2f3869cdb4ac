"""Accounts receivable: bill submissions to payers and payment postings."""
