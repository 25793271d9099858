-- Distinct words of the autocomplete vocabulary.
SELECT DISTINCT value AS word FROM suggest_terms WHERE value IS NOT NULL
