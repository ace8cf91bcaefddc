WITH {panel}, {project_ids}, {pin_directory}
SELECT pin, pin10, keypin, municipality, township, appellant, slug FROM pin_dir
