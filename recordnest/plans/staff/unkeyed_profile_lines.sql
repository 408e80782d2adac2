-- uses: bracketed_profiles
SELECT line FROM bracketed_profiles
