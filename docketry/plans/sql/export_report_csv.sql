-- An export that loses nothing reads back as the report itself.
FROM {{classify_hearings_v2}}
