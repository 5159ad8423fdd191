"""Read-only reports. Each takes DataFrames and returns a DataFrame.

A ``records`` parameter takes chat deliveries, which may contain multiple rows per chat. Except for
reports on the deliveries themselves, each report deduplicates to the latest version of each chat,
so it also accepts the chat table as input.
"""
