-- Clean backup records with key spellings reconciled and video made scalar.
SELECT rec_id, categorie, href, text, grammar_categorie, video FROM clean_records
