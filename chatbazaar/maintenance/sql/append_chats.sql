WITH decided AS (
    SELECT
        *,
        CASE
            WHEN coalesce(body.chat_type, '') NOT IN ('private', 'group') THEN 'bad_type'
            WHEN coalesce(len(member_ids), 0) < 2 THEN 'too_few_members'
            WHEN (SELECT count(*) FROM users WHERE list_contains(member_ids, id)) < len(member_ids)
            THEN 'bad_members'
            ELSE 'added'
        END AS outcome
    FROM ({{maintenance/ordered_requests}})
    WHERE kind = 'create_chat'
)
SELECT
    request_id,
    outcome,
    CASE WHEN outcome = 'added' THEN member_ids[1] END AS created_by,
    CASE WHEN outcome = 'added' THEN len(member_ids) END AS members_added,
    CASE
        WHEN outcome = 'added'
        THEN step + greatest(0, (SELECT max(id) FROM chats), (SELECT max(chat_id) FROM chat_members))
    END AS chat_id
FROM decided
