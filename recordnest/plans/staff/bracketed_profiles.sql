-- uses: person_profile_table
SELECT id, concat(
    'Person[id=', id, ',forename=', forename, ',surname=', surname, ',knowledge=[',
    array_to_string(list_transform(knowledge, lambda item:
        format('KnowledgeItem[personId={},name={},level={}]', id, item.name, item.level)), ', '),
    '],interests=[', array_to_string(interests, ', '), ']]') AS line
FROM person_profile_table
