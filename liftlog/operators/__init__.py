"""DataFrame operators: cleaning, keys, pages, versions and reports."""
