WITH {project_ids}
SELECT pin, project_id, source FROM pids
