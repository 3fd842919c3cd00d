"""Operations on training text: tokens, quality, duplicates, leaks, toxicity, pages and URLs."""
