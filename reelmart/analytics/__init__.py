"""Analytical queries on films, people and economic indicators, implemented as DataFrame transformations.

A parameter named after a table expects that table. Delimited lists such as genres are compared as whole strings.
"""
