-- uses: split_lines
SELECT tokens[1] AS person_key, tokens FROM split_lines WHERE feed = 'person_lines' AND len(tokens) >= 1
