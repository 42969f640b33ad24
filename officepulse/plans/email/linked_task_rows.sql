-- Every combination of task, list, user, location and parent rows. Weeks start on Sundays.
SELECT
    task.id, task.user_id, task.created_at, task.closed_at, task.task_status, task.priority,
    task.loaded_at, list.title,
    task.closed_at::DATE AS closed_date,
    ((task.closed_at::DATE - task.created_at::DATE) - 2 * (
        date_trunc('week', task.closed_at::DATE + 1)::DATE
        - date_trunc('week', task.created_at::DATE + 1)::DATE
    ) // 7)::INTEGER AS age,
    staff.id AS staff_id,
    place.id AS location_id,
    place.name AS location_name,
    parent.id AS parent_id,
    parent.member_number
FROM tasks AS task
JOIN task_lists AS list ON list.id = task.task_list_id
LEFT JOIN staff_users AS staff ON staff.id = task.user_id
LEFT JOIN locations AS place ON place.id = staff.location_id
LEFT JOIN locations AS parent ON parent.id = place.office_group_id
