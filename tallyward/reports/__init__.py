"""Business reports built on the staging layer.

Revenue is the amount paid, not the amount billed. Visit counts include no-shows. Financial
reports count billed visits, so an unbilled visit is excluded and a visit with two bills is
counted twice.
"""
